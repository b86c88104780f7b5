"""Cleansing: raw log lines to typed, masked rows of the cleansed layer.

Each log is described by a `LogSpec`: its output columns in order, the JSON key each comes
from and how the value is converted. One `from_json` per line extracts every key at once, so a
line is parsed once for its fields (plus one cheap length scan for validity).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import (
    int_field,
    mask_name,
    mask_phone,
    parse,
    redact_always,
    redact_present,
    reg_source_name,
    trimmed,
)
from strata.functions.json_lines import valid_objects

# Conversions a column can use. "text" keeps the JSON value as text.
INT, TEXT, NAME, PHONE, PASSWORD, CHANNEL = "int", "text", "name", "phone", "password", "channel"


@dataclass(frozen=True)
class FieldSpec:
    name: str
    kind: str = TEXT
    key: str | None = None  # JSON key; defaults to the column name

    @property
    def source(self) -> str:
        return self.key or self.name


@dataclass(frozen=True)
class LogSpec:
    """How one raw log becomes one cleansed table."""

    log: str  # raw log table name
    target: str  # cleansed table name
    columns: tuple[FieldSpec, ...]
    is_fact: bool  # facts carry the load day as `time`; dimensions are snapshots
    website_key: str = "dn"
    extra_keys: tuple[str, ...] = field(default=())

    @property
    def keys(self) -> list[str]:
        keys = [c.source for c in self.columns if c.kind != PASSWORD]
        keys.append(self.website_key)
        keys.extend(self.extra_keys)
        return list(dict.fromkeys(keys))

    @property
    def output_columns(self) -> list[str]:
        cols = [c.name for c in self.columns]
        return cols + (["time", "website"] if self.is_fact else ["website"])

    @property
    def schema(self) -> T.StructType:
        fields = [
            T.StructField(c.name, T.IntegerType() if c.kind == INT else T.StringType(), True)
            for c in self.columns
        ]
        if self.is_fact:
            fields.append(T.StructField("time", T.StringType(), True))
        fields.append(T.StructField("website", T.StringType(), True))
        return T.StructType(fields)


def _cols(*specs) -> tuple[FieldSpec, ...]:
    out = []
    for s in specs:
        out.append(FieldSpec(*s) if isinstance(s, tuple) else FieldSpec(s))
    return tuple(out)


MEMBERS = LogSpec(
    "member_log",
    "members",
    _cols(
        ("uid", INT), ("ad_id", INT), "birthday", "email", ("fullname", NAME), "iconurl",
        "lastlogin", "mailaddr", "memberlevel", ("password", PASSWORD), "paymoney",
        ("phone", PHONE), "qq", "register", "regupdatetime", "unitname", "userip", "zipcode",
    ),
    is_fact=True,
)
REGISTRATIONS = LogSpec(
    "member_regtype_log",
    "registrations",
    _cols(
        ("uid", INT), "appkey", "appregurl", "bdp_uuid", "createtime", "domain", "isranreg",
        "regsource", ("regsourcename", CHANNEL, "regsource"), ("websiteid", INT),
    ),
    is_fact=True,
)
PAYMENTS = LogSpec(
    "member_paymoney_log",
    "payments",
    _cols(("uid", INT), "paymoney", ("siteid", INT), ("vip_id", INT)),
    is_fact=True,
)
BINDINGS = LogSpec(
    "member_wxbound_log",
    "bindings",
    _cols(
        ("uid", INT), "unionid", "openid", "nickname", "isdefault", "headimgurl", "boundtime",
        ("bindsource", INT),
    ),
    is_fact=True,
)
ADS = LogSpec("base_ad_log", "ads", _cols(("adid", INT), "adname"), is_fact=False)
SITES = LogSpec(
    "base_website_log",
    "sites",
    _cols(("siteid", INT), "sitename", "siteurl", ("delete", INT), "createtime", "creator"),
    is_fact=False,
)
TIERS = LogSpec(
    "vip_level_log",
    "tiers",
    _cols(
        ("vip_id", INT), "vip_level", "start_time", "end_time", "last_modify_time", "max_free",
        "min_free", "next_level", "operator",
    ),
    is_fact=False,
)
ACCOUNTS = LogSpec(
    "wx_type_log",
    "accounts",
    _cols(
        ("bind_source", INT), "app_id", "token_secret", "wx_name", "wx_no", "creator",
        "createtime",
    ),
    is_fact=False,
)

SPECS = (MEMBERS, REGISTRATIONS, PAYMENTS, BINDINGS, ADS, SITES, TIERS, ACCOUNTS)
SPEC_BY_LOG = {s.log: s for s in SPECS}
SPEC_BY_TARGET = {s.target: s for s in SPECS}

# Contact columns of the member table redacted on request, beyond name, phone and password.
CONTACT_COLUMNS = ("email", "qq", "userip", "mailaddr")


def _convert(c: FieldSpec, value: Column) -> Column:
    if c.kind == INT:
        return int_field(value)
    if c.kind == NAME:
        return mask_name(value)
    if c.kind == PHONE:
        return mask_phone(value)
    if c.kind == PASSWORD:
        return redact_always()
    if c.kind == CHANNEL:
        return reg_source_name(value)
    return value


def parsed_lines(lines: DataFrame, spec: LogSpec) -> DataFrame:
    """The valid raw lines with their parsed struct `obj`."""
    return valid_objects(lines, spec.keys)


def cleansed_from_parsed(parsed: DataFrame, spec: LogSpec, redact=(), keep=()) -> DataFrame:
    """Project valid parsed lines to the spec's columns, after those of the line to `keep`."""
    out = [F.col(c) for c in keep]
    for c in spec.columns:
        value = _convert(c, F.col("obj").getField(c.source))
        if c.name in redact:
            value = redact_present(value)
        out.append(value.alias(c.name))
    if spec.is_fact:
        out.append(F.col("log_day").alias("time"))
    out.append(F.col("obj").getField(spec.website_key).alias("website"))
    return parsed.select(*out)


def cleanse(lines: DataFrame, spec: LogSpec, redact=(), keep=()) -> DataFrame:
    """Cleanse raw lines: keep valid JSON objects, convert and mask fields, stamp the load day.

    `redact` names further columns replaced by six stars where present, `keep` columns of the raw
    lines, such as `line_no`, that stay. Repeated lines are
    kept: payments carry no id, so two equal lines may be two payments.
    """
    return cleansed_from_parsed(parsed_lines(lines, spec), spec, redact, keep)


def flagged_lines(logs: DataFrame) -> DataFrame:
    """Stacked raw lines (with `log`) flagged `valid`, with their trimmed text and the raw
    text of `dn` and `uid`, for reports on the logs themselves."""
    t = trimmed(F.col("line"))
    valid, obj = parse(t, ["dn", "uid"])
    return logs.select(
        "log", "line_no", "log_day", "line",
        t.alias("text"), valid.alias("valid"),
        obj.getField("dn").alias("dn"), obj.getField("uid").alias("uid_text"),
    )


def invalid_lines(logs: DataFrame) -> DataFrame:
    """Every line that is not one JSON object, with its origin, for quarantine and replay."""
    return flagged_lines(logs).where(~F.col("valid")).select("log", "line_no", "log_day", "line")


# Text that is a number, whole or not.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def quality_report(logs: DataFrame) -> DataFrame:
    """Per (log, log_day): lines, valid, invalid, repeated, no_website, zero_uid, bad_uid.

    Equal texts are first collapsed with their multiplicity (a map-side combined aggregate),
    so the second aggregate sees one row per distinct text and counts repeats exactly. Texts
    are compared by their SHA-256 digest, so the shuffle carries 32 bytes per distinct line
    instead of the line itself (profile lines can run to many kilobytes).
    """
    uid_logs = F.col("log").isin(*[s.log for s in SPECS if any(c.name == "uid" for c in s.columns)])
    f = flagged_lines(logs).withColumn("text", F.unhex(F.sha2(F.col("text"), 256)))
    per_text = f.groupBy("log", "log_day", "valid", "text").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("dn").alias("dn"),
        F.first("uid_text").alias("uid_text"),
    )
    v = F.col("valid")
    n = F.col("n")
    zero_uid = uid_logs & (F.col("uid_text").isNull() | (F.col("uid_text") == ""))
    bad_uid = uid_logs & ~zero_uid & ~F.trim("uid_text").rlike(NUMBER)
    no_site = F.col("dn").isNull() | (F.col("dn") == "")

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    return per_text.groupBy("log", "log_day").agg(
        F.sum(n).cast("bigint").alias("lines"),
        count_if(v).alias("valid"),
        count_if(~v).alias("invalid"),
        F.sum(F.when(v, n - 1).otherwise(F.lit(0))).cast("bigint").alias("repeated"),
        count_if(v & no_site).alias("no_website"),
        count_if(v & zero_uid).alias("zero_uid"),
        count_if(v & bad_uid).alias("bad_uid"),
    )


def repeated_lines(lines: DataFrame, spec: LogSpec, columns=("uid", "website", "paymoney")) -> DataFrame:
    """Valid lines whose trimmed text occurs at least twice on a load day, with the number of
    copies and the line's cleansed `columns`. Nothing is removed from the cleansed table."""
    t = trimmed(F.col("line"))
    valid, _ = parse(t, ["dn"])
    groups = (
        lines.where(valid)
        .groupBy("log_day", t.alias("line_text"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    # Each repeated text is parsed into its cleansed values once, after the aggregate.
    parsed = parsed_lines(groups.withColumn("line", F.col("line_text")), spec)
    by_name = {c.name: c for c in spec.columns}
    values = []
    for name in columns:
        if name == "website":
            values.append(F.col("obj").getField(spec.website_key).alias("website"))
        else:
            c = by_name[name]
            values.append(_convert(c, F.col("obj").getField(c.source)).alias(name))
    return parsed.select("log_day", "line_text", "copies", *values)


def stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)

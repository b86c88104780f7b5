"""The warehouse's individual steps run on their own, each taking (spark, log folder).

Every step of the layer jobs (scans, projections, joins, aggregates, windows, unions and the
column functions) can be run alone over the whole raw logs to inspect what it produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import OPEN_END, amount, day_to_date
from strata.functions.json_lines import valid_objects
from strata.operators import history as H
from strata.operators import marts as M
from strata.operators import profile as P
from strata.operators.cleanse import SPEC_BY_LOG
from strata.plans import expected_sql as sql
from strata.plans.history import HISTORY_BODY_SQL, START_DATE_SQL, DAILY_PAYMENT_INCREMENT_SQL, MERGE_DAY, TIERS_DIMENSION_SQL, day_totals_sql
from strata.plans.integrated import ADS_DIMENSION_SQL, LATEST_MEMBERS_SQL, LATEST_REGISTRATIONS_SQL, SITES_DIMENSION_SQL, on_wide
from strata.plans.sources import cleansed, wide
from strata.sources.logs import ALL_LOGS, read_log, read_logs
from strata.sources.tables import conform


def _c(spark: SparkSession, log_dir: str, target: str) -> DataFrame:
    return cleansed(spark, log_dir, target)


def scan_log_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """All raw lines of the eight logs, read with the declared schema, with their log name."""
    return read_logs(spark, log_dir).select("log", "line_no", "log_day", "landed_at", "line")


def filter_json_objects(spark: SparkSession, log_dir: str) -> DataFrame:
    """The lines that are exactly one JSON object, trimmed, with their origin."""
    parts = []
    for log in ALL_LOGS:
        v = valid_objects(read_log(spark, log_dir, log), ["dn"])
        parts.append(v.select(F.lit(log).alias("log"), "line_no", "log_day", F.trim("line", F.lit(" \t\r\n")).alias("text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def project_members(spark: SparkSession, log_dir: str) -> DataFrame:
    """Cleansed members without birthday and the profile's own paymoney (18 columns)."""
    return _c(spark, log_dir, "members").drop("birthday", "paymoney")


def project_registrations(spark: SparkSession, log_dir: str) -> DataFrame:
    """Cleansed sign-ups with `reg_createtime` and `siteid` renamed, without the load day."""
    r = _c(spark, log_dir, "registrations")
    return r.withColumnsRenamed({"createtime": "reg_createtime", "websiteid": "siteid"}).drop("time")


def project_ads(spark: SparkSession, log_dir: str) -> DataFrame:
    """Cleansed ads with `adid` renamed `ad_id`."""
    return _c(spark, log_dir, "ads").withColumnRenamed("adid", "ad_id")


def project_sites(spark: SparkSession, log_dir: str) -> DataFrame:
    """Cleansed sites with delete, createtime and creator prefixed `site_`."""
    return _c(spark, log_dir, "sites").withColumnsRenamed(
        {"delete": "site_delete", "createtime": "site_createtime", "creator": "site_creator"}
    )


def project_vip_levels(spark: SparkSession, log_dir: str) -> DataFrame:
    """Cleansed tiers with the seven tier attributes prefixed `vip_`."""
    names = ["start_time", "end_time", "last_modify_time", "max_free", "min_free", "next_level", "operator"]
    return _c(spark, log_dir, "tiers").withColumnsRenamed({n: f"vip_{n}" for n in names})


def project_payments(spark: SparkSession, log_dir: str) -> DataFrame:
    """Payer, exact amount, tier id and website of every cleansed payment."""
    p = _c(spark, log_dir, "payments")
    return p.select("uid", amount(F.col("paymoney")).alias("paymoney"), "vip_id", "website")


def project_mart_input(spark: SparkSession, log_dir: str) -> DataFrame:
    """The 13 wide-table columns the marts start from."""
    return M.mart_input(wide(spark, log_dir))


def filter_load_day(spark: SparkSession, log_dir: str, day: str = MERGE_DAY) -> DataFrame:
    """One load day's cleansed payments."""
    return _c(spark, log_dir, "payments").where(F.col("time") == F.lit(day))


# Record type the payments are bound to: wide ids, the exact amount and the load day.
PAYMENT_RECORD = T.StructType(
    [
        T.StructField("uid", T.LongType()), T.StructField("website", T.StringType()),
        T.StructField("paymoney", T.DecimalType(10, 4)), T.StructField("siteid", T.LongType()),
        T.StructField("vip_id", T.LongType()), T.StructField("time", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)


def conform_schema(spark: SparkSession, log_dir: str) -> DataFrame:
    """Cleansed payments bound by name to the payment record type, widening the ids and
    reading the amount as a decimal; the record's `channel` is absent from payments (NULL)."""
    return conform(_c(spark, log_dir, "payments"), PAYMENT_RECORD)


def join_registration(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each member's current profile with its current sign-up (NULLs when it has none)."""
    m = P.latest_members(_c(spark, log_dir, "members")).select("uid", "website", "memberlevel", "time")
    r = P.latest_registrations(_c(spark, log_dir, "registrations")).where(F.col("website").isNotNull())
    return m.join(r, ["uid", "website"], "left").select("uid", "website", "memberlevel", "time", "regsourcename", "siteid", "reg_createtime")


def join_ad(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each member with the name of the ad that brought it."""
    m = P.latest_members(_c(spark, log_dir, "members")).select("uid", "website", "ad_id")
    return m.join(P.ads_dimension(_c(spark, log_dir, "ads")), ["ad_id", "website"], "left").select("uid", "website", "ad_id", "adname")


def join_site(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each member's sign-up with the site its site id names on the same website."""
    r = P.latest_registrations(_c(spark, log_dir, "registrations")).select("uid", "website", "siteid")
    s = P.sites_dimension(_c(spark, log_dir, "sites")).select("siteid", "website", "sitename", "site_delete")
    return r.join(s, ["siteid", "website"], "left").select("uid", "website", "siteid", "sitename", "site_delete")


def join_payments(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each member fanned out to one row per payment over all days (one row if none)."""
    m = P.latest_members(_c(spark, log_dir, "members")).select("uid", "website", "memberlevel")
    p = _c(spark, log_dir, "payments").select("uid", "website", "paymoney", "vip_id", "time").where(F.col("website").isNotNull())
    return m.join(p, ["uid", "website"], "left")


def join_vip(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each payment with the tier its vip_id names on its website (NULLs when none)."""
    p = _c(spark, log_dir, "payments").select("uid", "website", "vip_id", "paymoney", "time")
    t = P.tiers_dimension(_c(spark, log_dir, "tiers")).select("vip_id", "website", "vip_level")
    return p.join(t, ["vip_id", "website"], "left").select("uid", "website", "vip_id", "vip_level", "paymoney", "time")


def join_payment_vip_inner(spark: SparkSession, log_dir: str) -> DataFrame:
    """Only the payments whose vip_id names a tier on their website."""
    p = _c(spark, log_dir, "payments").select("uid", "website", "vip_id", "paymoney", "time")
    t = P.tiers_dimension(_c(spark, log_dir, "tiers")).select("vip_id", "website", "vip_level")
    return p.join(t, ["vip_id", "website"], "inner").select("uid", "website", "vip_id", "vip_level", "paymoney", "time")


def rank_payers(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every member numbered by descending total within website and member level (NULL totals
    last, ties by smaller uid); large groups are ranked across many tasks."""
    w = wide(spark, log_dir).select("uid", "memberlevel", "paymoney", "website")
    return M.rank_within_groups(w, ["website", "memberlevel"], [F.col("paymoney").desc_nulls_last(), F.col("uid").asc_nulls_last()])


def history_close_intervals(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each member's matched paying days as versions, each ended by the next one's start."""
    d = H.matched_day_totals(_c(spark, log_dir, "payments"), _c(spark, log_dir, "tiers"))
    w = Window.partitionBy("uid", "website").orderBy("start_time")
    v = d.select("uid", "website", "vip_level", day_to_date(F.col("time")).alias("start_time"))
    return v.select("uid", "website", "vip_level", "start_time", F.lead("start_time", 1, OPEN_END).over(w).alias("end_time"))


def history_running_total(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each member's matched paying days with the running total up to that day."""
    d = H.matched_day_totals(_c(spark, log_dir, "payments"), _c(spark, log_dir, "tiers"))
    w = Window.partitionBy("uid", "website").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.select(
        "uid", "website", day_to_date(F.col("time")).alias("start_time"),
        F.sum(F.coalesce("paymoney", F.lit(0))).over(w).cast("decimal(20,4)").alias("paymoney"),
    )


def union_increment_history(spark: SparkSession, log_dir: str, day: str = MERGE_DAY) -> DataFrame:
    """The history of the days before `day` followed by `day`'s increment, duplicates kept."""
    payments, tiers = _c(spark, log_dir, "payments"), _c(spark, log_dir, "tiers")
    before = H.build_history(payments.where(F.col("time") < F.lit(day)), tiers)
    return before.unionByName(H.daily_increment(payments, tiers, day).select(*H.HISTORY_COLUMNS))


def _field_lines(spark: SparkSession, log_dir: str, log: str) -> DataFrame:
    spec = SPEC_BY_LOG[log]
    return valid_objects(read_log(spark, log_dir, log), spec.keys)


def json_string_field(spark: SparkSession, log_dir: str) -> DataFrame:
    """The member level of every valid profile line, read as text."""
    return _field_lines(spark, log_dir, "member_log").select("line_no", F.col("obj.memberlevel").alias("memberlevel"))


def json_int_field(spark: SparkSession, log_dir: str) -> DataFrame:
    """The integer keys of every valid payment line (missing, null or empty give 0)."""
    return _c(spark, log_dir, "payments").select("uid", "siteid", "vip_id", "website")


def decode_reg_source(spark: SparkSession, log_dir: str) -> DataFrame:
    """Sign-up channel codes and their names."""
    return _c(spark, log_dir, "registrations").select("uid", "website", "regsource", "regsourcename")


def mask_name(spark: SparkSession, log_dir: str) -> DataFrame:
    """Masked names of every valid profile line."""
    return _c(spark, log_dir, "members").select("uid", "website", "fullname")


def mask_phone(spark: SparkSession, log_dir: str) -> DataFrame:
    """Masked phone numbers of every valid profile line."""
    return _c(spark, log_dir, "members").select("uid", "website", "phone")


def redact_password(spark: SparkSession, log_dir: str) -> DataFrame:
    """The stored password of every valid profile line (always redacted)."""
    return _c(spark, log_dir, "members").select("uid", "website", "password")


def stamp_load_day(spark: SparkSession, log_dir: str) -> DataFrame:
    """The load day stamped on every valid payment line."""
    return _c(spark, log_dir, "payments").select("uid", "website", "time")


def open_validity_interval(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each load day with payments as the start and open end of a history version."""
    days = _c(spark, log_dir, "payments").select("time").distinct()
    return days.select("time", day_to_date(F.col("time")).alias("start_time"), F.lit(OPEN_END).alias("end_time"))


def cast_money(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every payment's amount text and its exact decimal (NULL when unreadable)."""
    return _c(spark, log_dir, "payments").select("uid", "website", "paymoney", amount(F.col("paymoney")).alias("amount"))


# Plain-SQL statements of the same results, over the raw logs.

_W = sql.with_cleansed
SCAN_LOG_LINES_SQL = " UNION ALL ".join(f"SELECT '{log}' AS log, line_no, log_day, landed_at, line FROM {log}" for log in ALL_LOGS)
FILTER_JSON_OBJECTS_SQL = " UNION ALL ".join(
    f"SELECT '{log}' AS log, line_no, log_day, t AS text FROM ({sql.valid_lines(log)})" for log in ALL_LOGS
)
PROJECT_MEMBERS_SQL = f"{_W('members')} SELECT * EXCLUDE (birthday, paymoney) FROM members"
PROJECT_REGISTRATIONS_SQL = (
    f"{_W('registrations')} SELECT uid, appkey, appregurl, bdp_uuid, createtime AS reg_createtime, domain, isranreg, "
    "regsource, regsourcename, websiteid AS siteid, website FROM registrations"
)
PROJECT_ADS_SQL = f"{_W('ads')} SELECT adid AS ad_id, adname, website FROM ads"
PROJECT_SITES_SQL = (
    f"{_W('sites')} SELECT siteid, sitename, siteurl, delete AS site_delete, createtime AS site_createtime, "
    "creator AS site_creator, website FROM sites"
)
PROJECT_VIP_LEVELS_SQL = (
    f"{_W('tiers')} SELECT vip_id, vip_level, start_time AS vip_start_time, end_time AS vip_end_time, "
    "last_modify_time AS vip_last_modify_time, max_free AS vip_max_free, min_free AS vip_min_free, "
    "next_level AS vip_next_level, operator AS vip_operator, website FROM tiers"
)
PROJECT_PAYMENTS_SQL = f"{_W('payments')} SELECT uid, {sql.amount()} AS paymoney, vip_id, website FROM payments"
PROJECT_MART_INPUT_SQL = on_wide(f"SELECT {', '.join(M.MART_INPUT_COLUMNS)} FROM wide")
FILTER_LOAD_DAY_SQL = sql.cleansed("payments", day=MERGE_DAY)
JOIN_REGISTRATION_SQL = f"""{_W('members', 'registrations')}, lm AS ({LATEST_MEMBERS_SQL}), lr AS ({LATEST_REGISTRATIONS_SQL})
SELECT lm.uid, lm.website, lm.memberlevel, lm.time, lr.regsourcename, lr.siteid, lr.reg_createtime
FROM lm LEFT JOIN lr ON lr.uid = lm.uid AND lr.website = lm.website"""
JOIN_AD_SQL = f"""{_W('members', 'ads')}, lm AS ({LATEST_MEMBERS_SQL}), ad AS ({ADS_DIMENSION_SQL})
SELECT lm.uid, lm.website, lm.ad_id, ad.adname FROM lm LEFT JOIN ad ON ad.adid = lm.ad_id AND ad.website = lm.website"""
JOIN_SITE_SQL = f"""{_W('registrations', 'sites')}, lr AS ({LATEST_REGISTRATIONS_SQL}), s AS ({SITES_DIMENSION_SQL})
SELECT lr.uid, lr.website, lr.siteid, s.sitename, s.delete AS site_delete
FROM lr LEFT JOIN s ON s.siteid = lr.siteid AND s.website = lr.website"""
JOIN_PAYMENTS_SQL = f"""{_W('members', 'payments')}, lm AS ({LATEST_MEMBERS_SQL})
SELECT lm.uid, lm.website, lm.memberlevel, p.paymoney, p.vip_id, p.time
FROM lm LEFT JOIN payments p ON p.uid = lm.uid AND p.website = lm.website"""
_VIP_JOIN = f"""{_W('payments', 'tiers')}, t AS ({TIERS_DIMENSION_SQL})
SELECT p.uid, p.website, p.vip_id, t.vip_level, p.paymoney, p.time
FROM payments p {{kind}} JOIN t ON t.vip_id = p.vip_id AND t.website = p.website"""
JOIN_VIP_SQL = _VIP_JOIN.format(kind="LEFT")
JOIN_PAYMENT_VIP_INNER_SQL = _VIP_JOIN.format(kind="INNER")
RANK_PAYERS_SQL = on_wide(
    "SELECT uid, memberlevel, paymoney, website, row_number() OVER (PARTITION BY website, memberlevel "
    "ORDER BY paymoney DESC NULLS LAST, uid ASC NULLS LAST)::INTEGER AS rownum FROM wide"
)
DECODE_REG_SOURCE_SQL = f"{_W('registrations')} SELECT uid, website, regsource, regsourcename FROM registrations"
MASK_NAME_SQL = f"{_W('members')} SELECT uid, website, fullname FROM members"
MASK_PHONE_SQL = f"{_W('members')} SELECT uid, website, phone FROM members"
REDACT_PASSWORD_SQL = f"{_W('members')} SELECT uid, website, password FROM members"
STAMP_LOAD_DAY_SQL = f"{_W('payments')} SELECT uid, website, time FROM payments"
OPEN_VALIDITY_INTERVAL_SQL = (
    f"{_W('payments')} SELECT DISTINCT time, substr(time, 1, 4) || '-' || substr(time, 5, 2) || '-' || substr(time, 7, 2) "
    "AS start_time, '9999-12-31' AS end_time FROM payments"
)
CAST_MONEY_SQL = f"{_W('payments')} SELECT uid, website, paymoney, {sql.amount()} AS amount FROM payments"
JSON_STRING_FIELD_SQL = (
    f"SELECT line_no, json_extract_string(t, '$.memberlevel') AS memberlevel FROM ({sql.valid_lines('member_log')})"
)
JSON_INT_FIELD_SQL = f"{_W('payments')} SELECT uid, siteid, vip_id, website FROM payments"
HISTORY_CLOSE_INTERVALS_SQL = day_totals_sql() + f"""
SELECT uid, website, vip_level, {START_DATE_SQL} AS start_time,
  coalesce(lead({START_DATE_SQL}) OVER (PARTITION BY uid, website ORDER BY time), '9999-12-31') AS end_time FROM d"""
HISTORY_RUNNING_TOTAL_SQL = day_totals_sql() + f"""
SELECT uid, website, {START_DATE_SQL} AS start_time,
  sum(coalesce(day_total, 0)) OVER (PARTITION BY uid, website ORDER BY time ROWS UNBOUNDED PRECEDING)::DECIMAL(20,4) AS paymoney
FROM d"""
_HISTORY_BEFORE_SQL = day_totals_sql(f"WHERE p.time < '{MERGE_DAY}'") + HISTORY_BODY_SQL
UNION_INCREMENT_HISTORY_SQL = (
    f"SELECT * FROM ({_HISTORY_BEFORE_SQL}) UNION ALL SELECT * FROM ({DAILY_PAYMENT_INCREMENT_SQL})"
)
CONFORM_SCHEMA_SQL = (
    f"{_W('payments')} SELECT uid::BIGINT AS uid, website, {sql.amount()} AS paymoney, siteid::BIGINT AS siteid, "
    "vip_id::BIGINT AS vip_id, time, NULL::VARCHAR AS channel FROM payments"
)

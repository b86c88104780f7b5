"""Jobs of the cleansed layer, each taking (spark, folder of raw log tables).

Each cleanser reads its log with a declared schema, drops lines that are not one JSON object,
converts and masks fields, and writes the cleansed table: facts replace their
(time, website) partitions, so rerunning a day never duplicates it; dimension snapshots
replace the websites they contain. The job returns the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleanse import CONTACT_COLUMNS, SPEC_BY_TARGET, invalid_lines, quality_report, repeated_lines
from strata.plans import expected_sql as sql
from strata.plans.sources import cleansed, scratch_warehouse
from strata.session import fresh_dir
from strata.sources.log_days import LogDays
from strata.sources.logs import ALL_LOGS, FACT_LOGS, read_log, read_logs

# Day read by the single-day read job unless told otherwise.
READ_DAY = "20261111"


def _clean_and_store(spark: SparkSession, log_dir: str, target: str) -> DataFrame:
    wh = scratch_warehouse(spark, f"clean-{target}")
    wh.write_cleansed(target, cleansed(spark, log_dir, target))
    return wh.read_cleansed(target)


def clean_members(spark: SparkSession, log_dir: str) -> DataFrame:
    """Member profiles with name, phone and password masked, stamped with the load day."""
    return _clean_and_store(spark, log_dir, "members")


def clean_registrations(spark: SparkSession, log_dir: str) -> DataFrame:
    """Sign-ups with the channel decoded, stamped with the load day."""
    return _clean_and_store(spark, log_dir, "registrations")


def clean_payments(spark: SparkSession, log_dir: str) -> DataFrame:
    """Payments: payer, amount as text, site and tier, stamped with the load day."""
    return _clean_and_store(spark, log_dir, "payments")


def clean_wechat_bindings(spark: SparkSession, log_dir: str) -> DataFrame:
    """Member-to-WeChat bindings, stamped with the load day."""
    return _clean_and_store(spark, log_dir, "bindings")


def clean_ads(spark: SparkSession, log_dir: str) -> DataFrame:
    """The ad dimension snapshot."""
    return _clean_and_store(spark, log_dir, "ads")


def clean_sites(spark: SparkSession, log_dir: str) -> DataFrame:
    """The site dimension snapshot, deleted sites included."""
    return _clean_and_store(spark, log_dir, "sites")


def clean_vip_levels(spark: SparkSession, log_dir: str) -> DataFrame:
    """The VIP tier dimension snapshot; the discount value is not kept."""
    return _clean_and_store(spark, log_dir, "tiers")


def clean_wechat_accounts(spark: SparkSession, log_dir: str) -> DataFrame:
    """The WeChat official-account snapshot."""
    return _clean_and_store(spark, log_dir, "accounts")


def redact_member_contacts(spark: SparkSession, log_dir: str, columns=CONTACT_COLUMNS) -> DataFrame:
    """Member profiles with the contact `columns` (email, QQ, IP, mail address by default)
    redacted as well; the redaction happens before the write, so no clear value is stored."""
    wh = scratch_warehouse(spark, "clean-members-redacted")
    wh.write_cleansed("members", cleansed(spark, log_dir, "members", redact=columns))
    return wh.read_cleansed("members")


def invalid_log_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Quarantine every raw line that is not one JSON object, by log and load day."""
    wh = scratch_warehouse(spark, "quarantine")
    wh.write_quarantine(invalid_lines(read_logs(spark, log_dir)))
    return wh.read_quarantine()


def log_quality_report(spark: SparkSession, log_dir: str) -> DataFrame:
    """Per log and load day: lines, valid, invalid, repeated, and lines without website or uid."""
    return quality_report(read_logs(spark, log_dir))


def load_day_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Lines filed under each load day of the fact logs, from the index of landed files."""
    index = LogDays(spark, log_dir, fresh_dir(spark, "log-days"))
    index.refresh()
    return index.lines()


def repeated_payment_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Payment lines delivered more than once on a load day (kept everywhere else)."""
    spec = SPEC_BY_TARGET["payments"]
    return repeated_lines(read_log(spark, log_dir, spec.log), spec)


def read_day_payments(spark: SparkSession, log_dir: str, day: str = READ_DAY) -> DataFrame:
    """Write the payment table for all days, then read one day back; the filter on the
    partition column means only that day's folders are scanned."""
    wh = scratch_warehouse(spark, "payments-by-day")
    wh.write_cleansed("payments", cleansed(spark, log_dir, "payments"))
    return wh.read_cleansed("payments").where(F.col("time") == F.lit(day))


def compact_partitions(spark: SparkSession, log_dir: str, files_per_partition: int = 3) -> DataFrame:
    """Rewrite the payment table in place into at most `files_per_partition` Snappy files per
    (time, website) partition. The rewrite is staged and replaces each partition's files only
    when the job commits; the rows are unchanged."""
    wh = scratch_warehouse(spark, "payments-compact")
    wh.write_cleansed("payments", cleansed(spark, log_dir, "payments"))
    wh.write_cleansed("payments", wh.read_cleansed("payments"), files_per_partition=files_per_partition)
    return wh.read_cleansed("payments")


CLEAN_MEMBERS_SQL = sql.cleansed("members")
CLEAN_REGISTRATIONS_SQL = sql.cleansed("registrations")
CLEAN_PAYMENTS_SQL = sql.cleansed("payments")
CLEAN_WECHAT_BINDINGS_SQL = sql.cleansed("bindings")
CLEAN_ADS_SQL = sql.cleansed("ads")
CLEAN_SITES_SQL = sql.cleansed("sites")
CLEAN_VIP_LEVELS_SQL = sql.cleansed("tiers")
CLEAN_WECHAT_ACCOUNTS_SQL = sql.cleansed("accounts")
REDACTED_MEMBERS_SQL = sql.cleansed("members", redact=CONTACT_COLUMNS)
DAY_PAYMENTS_SQL = sql.cleansed("payments", day=READ_DAY)

_ALL_LINES = " UNION ALL ".join(
    f"SELECT '{log}' AS log, line_no, log_day, line, trim(line, {sql.PADDING}) AS t FROM {log}" for log in ALL_LOGS
)
_FLAGGED = (
    f"SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS valid FROM ({_ALL_LINES})"
)
LOAD_DAY_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{log}' AS log, log_day, count(*) AS lines FROM {log} GROUP BY log_day" for log in FACT_LOGS
)
INVALID_LINES_SQL = f"SELECT log, line_no, log_day, line FROM ({_FLAGGED}) WHERE NOT valid"
LOG_QUALITY_SQL = f"""
WITH f AS ({_FLAGGED}),
g AS (
  SELECT log, log_day, valid, t, count(*) AS n,
         CASE WHEN valid THEN json_extract_string(t, '$.dn') END AS dn,
         CASE WHEN valid THEN json_extract_string(t, '$.uid') END AS uid_text
  FROM f GROUP BY log, log_day, valid, t
),
h AS (
  SELECT *, log IN ('member_log', 'member_regtype_log', 'member_paymoney_log', 'member_wxbound_log') AS has_uid
  FROM g
)
SELECT log, log_day,
  sum(n)::BIGINT AS lines,
  sum(CASE WHEN valid THEN n ELSE 0 END)::BIGINT AS valid,
  sum(CASE WHEN NOT valid THEN n ELSE 0 END)::BIGINT AS invalid,
  sum(CASE WHEN valid THEN n - 1 ELSE 0 END)::BIGINT AS repeated,
  sum(CASE WHEN valid AND (dn IS NULL OR dn = '') THEN n ELSE 0 END)::BIGINT AS no_website,
  sum(CASE WHEN valid AND has_uid AND (uid_text IS NULL OR uid_text = '') THEN n ELSE 0 END)::BIGINT AS zero_uid,
  sum(CASE WHEN valid AND has_uid AND uid_text <> '' AND NOT regexp_full_match(trim(uid_text), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN n ELSE 0 END)::BIGINT AS bad_uid
FROM h GROUP BY log, log_day
"""
REPEATED_PAYMENT_LINES_SQL = f"""
WITH v AS ({sql.valid_lines('member_paymoney_log')}),
r AS (SELECT log_day, t AS line_text, count(*) AS copies FROM v GROUP BY log_day, t HAVING count(*) >= 2)
SELECT log_day, line_text, copies::BIGINT AS copies,
  CASE WHEN json_extract_string(line_text, '$.uid') IS NULL OR json_extract_string(line_text, '$.uid') = '' THEN 0
       ELSE TRY_CAST(json_extract_string(line_text, '$.uid') AS INTEGER) END AS uid,
  json_extract_string(line_text, '$.dn') AS website,
  json_extract_string(line_text, '$.paymoney') AS paymoney
FROM r
"""

"""Jobs on the payment and VIP history (SCD type 2), each taking (spark, folder of raw logs).

The stored history is cut into buckets by member: a merge writes the new contents of the buckets it
touches to a fresh folder and only then makes them current, so a failed merge leaves the old ones
readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import history as H
from strata.plans import expected_sql as sql
from strata.plans.integrated import TIERS_DIMENSION_SQL
from strata.plans.jobs import merge_into_history
from strata.plans.sources import LAST_DAY, cleansed, history, load_days, scratch_warehouse
from strata.session import ensure_checkpoint_dir

# Defaults: the day merged by the merge jobs, the late day, and the as-of date.
MERGE_DAY = LAST_DAY
LATE_DAY = "20261110"
AS_OF_DATE = "2026-11-15"


def daily_payment_increment(spark: SparkSession, log_dir: str, day: str = MERGE_DAY) -> DataFrame:
    """One load day's payers as open versions: day total and greatest matched VIP level."""
    return H.daily_increment(cleansed(spark, log_dir, "payments", day=day), cleansed(spark, log_dir, "tiers"), day)


def _merge_in_order(spark: SparkSession, log_dir: str, label: str, last: str, until: str | None = None) -> DataFrame:
    """Merge every load day into a stored history, one after the other, and `last` after all
    others; days after `until` are left out. The days are those that the payments have."""
    wh = scratch_warehouse(spark, label)
    payments = cleansed(spark, log_dir, "payments")
    if until is not None:
        payments = payments.where(F.col("time") <= F.lit(until))
    ensure_checkpoint_dir(spark)
    increments = H.day_increments(payments, cleansed(spark, log_dir, "tiers")).checkpoint()
    starts = {row["start_time"].replace("-", ""): row["start_time"] for row in increments.select("start_time").distinct().collect()}
    for day in [*sorted(starts.keys() - {last}), last]:
        merge_into_history(wh, increments.where(F.col("start_time") == F.lit(starts.get(day))), day)
    return wh.history.read()


def history_merge(spark: SparkSession, log_dir: str, day: str = MERGE_DAY) -> DataFrame:
    """Merge the days before `day` into a stored history in order, then `day` itself."""
    return _merge_in_order(spark, log_dir, "history-merge", last=day, until=day)


def history_merge_compound(spark: SparkSession, log_dir: str, days: list[str] | None = None) -> DataFrame:
    """The history after merging every load day in order, the compounding way (after each
    merge, each member's newest version holds the sum of all its versions), staged and then
    made current. The merges are replayed in one pass (`build_history_compound`), which equals
    calling `merge_day_compound` day by day."""
    tiers = cleansed(spark, log_dir, "tiers")
    payments = cleansed(spark, log_dir, "payments")
    table = scratch_warehouse(spark, "history-compound").history
    return table.replace(H.build_history_compound(payments, tiers, days or load_days()))


def late_day_merge(spark: SparkSession, log_dir: str, late_day: str = LATE_DAY) -> DataFrame:
    """Merge every day but `late_day` into a stored history in order, then the late day."""
    return _merge_in_order(spark, log_dir, "history-late", last=late_day)


def history_as_of(spark: SparkSession, log_dir: str, date: str = AS_OF_DATE) -> DataFrame:
    """Each member's total and VIP level in force on `date`."""
    return H.as_of(history(spark, log_dir), date)


def vip_level_changes(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every change of VIP level between consecutive versions of a member."""
    return H.level_changes(history(spark, log_dir))


def day_totals_sql(where: str = "") -> str:
    return f"""{sql.with_cleansed('payments', 'tiers')},
tier AS ({TIERS_DIMENSION_SQL}),
d AS (SELECT p.uid, p.website, p.time, sum({sql.amount('p.paymoney')})::DECIMAL(20,4) AS day_total,
             max(t.vip_level) AS vip_level
      FROM payments p JOIN tier t ON p.vip_id = t.vip_id AND p.website = t.website {where}
      GROUP BY p.uid, p.website, p.time)"""


START_DATE_SQL = "substr(time, 1, 4) || '-' || substr(time, 5, 2) || '-' || substr(time, 7, 2)"
HISTORY_BODY_SQL = f"""
SELECT uid,
  sum(coalesce(day_total, 0)) OVER (PARTITION BY uid, website ORDER BY time ROWS UNBOUNDED PRECEDING)::DECIMAL(20,4) AS paymoney,
  vip_level, {START_DATE_SQL} AS start_time,
  coalesce(lead({START_DATE_SQL}) OVER (PARTITION BY uid, website ORDER BY time), '9999-12-31') AS end_time,
  website
FROM d"""

HISTORY_SQL = day_totals_sql() + HISTORY_BODY_SQL
DAILY_PAYMENT_INCREMENT_SQL = (
    day_totals_sql(f"WHERE p.time = '{MERGE_DAY}'")
    + f"\nSELECT uid, day_total AS paymoney, vip_level, {START_DATE_SQL} AS start_time, '9999-12-31' AS end_time, website FROM d"
)
HISTORY_AS_OF_SQL = (
    f"WITH h AS ({HISTORY_SQL}) SELECT uid, website, paymoney, vip_level, start_time FROM h "
    f"WHERE start_time <= '{AS_OF_DATE}' AND '{AS_OF_DATE}' < end_time"
)
VIP_LEVEL_CHANGES_SQL = f"""WITH h AS ({HISTORY_SQL}),
l AS (SELECT *, lag(vip_level) OVER (PARTITION BY uid, website ORDER BY start_time) AS from_level,
             lag(start_time) OVER (PARTITION BY uid, website ORDER BY start_time) AS prev_start FROM h)
SELECT uid, website, start_time AS change_day, from_level, vip_level AS to_level
FROM l WHERE prev_start IS NOT NULL AND from_level IS DISTINCT FROM vip_level"""


def _nsum(a: str, b: str) -> str:
    return f"(CASE WHEN ({a}) IS NULL AND ({b}) IS NULL THEN NULL ELSE coalesce({a}, 0) + coalesce({b}, 0) END)::DECIMAL(38,4)"


_CALENDAR = ", ".join(f"('{d}', {i})" for i, d in enumerate(load_days(), start=1))
HISTORY_COMPOUND_SQL = day_totals_sql().replace("WITH ", "WITH RECURSIVE ", 1) + f""",
cal(time, k) AS (VALUES {_CALENDAR}),
dk AS (SELECT d.uid, d.website, d.time, d.vip_level, d.day_total::DECIMAL(38,4) AS amt, cal.k FROM d JOIN cal USING (time)),
first AS (SELECT uid, website, min(k) AS k0 FROM dk GROUP BY uid, website),
st(uid, website, k, p, n, frozen) AS (
  SELECT f.uid, f.website, f.k0, NULL::DECIMAL(38,4), x.amt, []::DECIMAL(38,4)[]
  FROM first f JOIN dk x ON x.uid IS NOT DISTINCT FROM f.uid AND x.website = f.website AND x.k = f.k0
  UNION ALL
  SELECT s.uid, s.website, s.k + 1,
    CASE WHEN inc.k IS NOT NULL THEN {_nsum('s.p', 's.n')} ELSE s.p END,
    CASE WHEN inc.k IS NOT NULL THEN {_nsum(_nsum('s.p', 's.n'), 'inc.amt')} ELSE {_nsum('s.p', 's.n')} END,
    CASE WHEN inc.k IS NOT NULL THEN list_append(s.frozen, s.n) ELSE s.frozen END
  FROM st s
  LEFT JOIN dk inc ON inc.uid IS NOT DISTINCT FROM s.uid AND inc.website = s.website AND inc.k = s.k + 1
  WHERE s.k < (SELECT max(k) FROM cal)
),
final AS (SELECT uid, website, list_append(frozen, n) AS vals FROM st WHERE k = (SELECT max(k) FROM cal)),
versions AS (
  SELECT uid, website, vip_level, {START_DATE_SQL} AS start_time,
         row_number() OVER (PARTITION BY uid, website ORDER BY time) AS i,
         lead({START_DATE_SQL}) OVER (PARTITION BY uid, website ORDER BY time) AS next_start
  FROM dk
)
SELECT v.uid, f.vals[v.i]::DECIMAL(20,4) AS paymoney, v.vip_level, v.start_time,
       coalesce(v.next_start, '9999-12-31') AS end_time, v.website
FROM versions v JOIN final f ON f.uid IS NOT DISTINCT FROM v.uid AND f.website = v.website"""

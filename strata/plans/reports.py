"""Report jobs over the cleansed layer and the wide table, each taking (spark, log folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import identity as I
from strata.operators import marts as M
from strata.operators import reports as R
from strata.operators import sketches as S
from strata.plans import expected_sql as sql
from strata.plans.history import HISTORY_SQL
from strata.plans.integrated import (
    LATEST_MEMBERS_SQL,
    LATEST_REGISTRATIONS_SQL,
    SITES_DIMENSION_SQL,
    TIERS_DIMENSION_SQL,
    on_wide,
)
from strata.plans.sources import cleansed, history, scratch_warehouse, wide


def _c(spark: SparkSession, log_dir: str, target: str) -> DataFrame:
    return cleansed(spark, log_dir, target)


def daily_website_revenue(spark: SparkSession, log_dir: str) -> DataFrame:
    """Payments, distinct payers and revenue per load day and website."""
    return R.daily_revenue(_c(spark, log_dir, "payments"))


def payer_reach(spark: SparkSession, log_dir: str) -> DataFrame:
    """How many different members paid on each website in any span of load days, estimated from one
    stored summary per day and website; the payments are read once, to make these."""
    wh = scratch_warehouse(spark, "payer-reach")
    wh.write_payer_summaries(S.payer_summaries(_c(spark, log_dir, "payments")))
    return S.payer_reach(wh.read_payer_summaries())


def ad_conversion(spark: SparkSession, log_dir: str) -> DataFrame:
    """Members, paying members and revenue per ad."""
    return M.conversion(wide(spark, log_dir), "website", "ad_id", "adname")


def reg_source_conversion(spark: SparkSession, log_dir: str) -> DataFrame:
    """Members, paying members and revenue per sign-up channel."""
    return M.conversion(wide(spark, log_dir), "website", "regsourcename")


def member_level_revenue(spark: SparkSession, log_dir: str) -> DataFrame:
    """Members, paying members and revenue per member level."""
    return M.conversion(wide(spark, log_dir), "website", "memberlevel")


def registration_cohort_revenue(spark: SparkSession, log_dir: str) -> DataFrame:
    """Members, paying members and revenue per registration month (yyyy-MM)."""
    return M.conversion(wide(spark, log_dir), "website", F.substring("register", 1, 7).alias("cohort"))


def tier_revenue(spark: SparkSession, log_dir: str) -> DataFrame:
    """Payments, payers and revenue per website and the tier named on each payment."""
    return R.tier_revenue(_c(spark, log_dir, "payments"), _c(spark, log_dir, "tiers"))


def site_revenue(spark: SparkSession, log_dir: str) -> DataFrame:
    """Payments and revenue per website and the site named on each payment."""
    return R.site_revenue(_c(spark, log_dir, "payments"), _c(spark, log_dir, "sites"))


def new_registrations_daily(spark: SparkSession, log_dir: str) -> DataFrame:
    """New sign-ups per website, creation day and channel, one per member."""
    return R.new_registrations(_c(spark, log_dir, "registrations"))


def unresolved_dimension_ids(spark: SparkSession, log_dir: str) -> DataFrame:
    """Fact rows whose ad, site, tier or account id has no dimension row on their website."""
    names = ("members", "registrations", "payments", "bindings", "ads", "sites", "tiers", "accounts")
    return R.unresolved_ids({n: _c(spark, log_dir, n) for n in names})


def bindings_per_account(spark: SparkSession, log_dir: str) -> DataFrame:
    """WeChat bindings, members and distinct WeChat users per official account and website."""
    return R.bindings_per_account(_c(spark, log_dir, "bindings"), _c(spark, log_dir, "accounts"))


def multi_bound_members(spark: SparkSession, log_dir: str) -> DataFrame:
    """Members bound to two or more distinct WeChat identities."""
    return R.multi_bound_members(_c(spark, log_dir, "bindings"))


def payer_retention(spark: SparkSession, log_dir: str) -> DataFrame:
    """How many of those who first paid on a day pay again each number of days later."""
    return R.payer_retention(cleansed(spark, log_dir, "payments"))


def tier_upgrades(spark: SparkSession, log_dir: str) -> DataFrame:
    """Payers whose greatest VIP level rose from one paying day to the next."""
    return R.tier_upgrades(history(spark, log_dir))


def payer_activity(spark: SparkSession, log_dir: str) -> DataFrame:
    """First and last paying day and the number of paying days of each payer."""
    return R.payer_activity(_c(spark, log_dir, "payments"))


def longest_payment_streak(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each payer's longest run of consecutive paying days."""
    return R.longest_streak(_c(spark, log_dir, "payments"))


def approx_distinct_payers(spark: SparkSession, log_dir: str) -> DataFrame:
    """Estimated distinct payers per load day and website (HyperLogLog++ sketch)."""
    return S.distinct_payers(_c(spark, log_dir, "payments"))


def approx_distinct_wechat_users(spark: SparkSession, log_dir: str) -> DataFrame:
    """Estimated distinct WeChat union ids bound per website."""
    return S.distinct_wechat_users(_c(spark, log_dir, "bindings"))


def approx_payment_quantiles(spark: SparkSession, log_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile payment per website."""
    return S.payment_quantiles(_c(spark, log_dir, "payments"))


def approx_heavy_payers(spark: SparkSession, log_dir: str) -> DataFrame:
    """Members making at least one percent of their website's payment lines."""
    return S.heavy_payers(_c(spark, log_dir, "payments"))


# Day splitting the load days into the halves compared by the lapsed-payer report.
LAPSE_SPLIT_DAY = "20261111"


def member_churn(spark: SparkSession, log_dir: str, split_day: str = LAPSE_SPLIT_DAY) -> DataFrame:
    """Members who paid before the split day but not on or after it, with their level."""
    return R.lapsed_payers(_c(spark, log_dir, "payments"), _c(spark, log_dir, "members"), split_day)


def wechat_identity_groups(spark: SparkSession, log_dir: str) -> DataFrame:
    """Accounts of one person, grouped through shared WeChat union ids across websites."""
    return I.identity_groups(_c(spark, log_dir, "bindings"))


def person_value(spark: SparkSession, log_dir: str) -> DataFrame:
    """Lifetime payments per person, over all accounts that shared WeChat identities link."""
    return I.person_value(_c(spark, log_dir, "payments"), _c(spark, log_dir, "bindings"))


# Plain-SQL statements of the same results, over the raw logs.

_AMT = sql.amount()

DAILY_WEBSITE_REVENUE_SQL = f"""{sql.with_cleansed('payments')}
SELECT time, website, count(*)::BIGINT AS payments, count(DISTINCT uid)::BIGINT AS payers,
  sum({_AMT})::DECIMAL(20,4) AS paymoney, count(*) FILTER (WHERE {_AMT} IS NULL)::BIGINT AS bad_amounts
FROM payments GROUP BY time, website"""


def _conversion_sql(group: str, select: str | None = None) -> str:
    return on_wide(
        f"SELECT {select or group}, count(*)::BIGINT AS members, count(paymoney)::BIGINT AS payers, "
        f"sum(paymoney)::DECIMAL(20,4) AS paymoney FROM wide GROUP BY {group}"
    )


AD_CONVERSION_SQL = _conversion_sql("website, ad_id, adname")
REG_SOURCE_CONVERSION_SQL = _conversion_sql("website, regsourcename")
MEMBER_LEVEL_REVENUE_SQL = _conversion_sql("website, memberlevel")
REGISTRATION_COHORT_REVENUE_SQL = _conversion_sql("website, substr(register, 1, 7)", "website, substr(register, 1, 7) AS cohort")

TIER_REVENUE_SQL = f"""{sql.with_cleansed('payments', 'tiers')}, tier AS ({TIERS_DIMENSION_SQL})
SELECT p.website, t.vip_level, count(*)::BIGINT AS payments, count(DISTINCT p.uid)::BIGINT AS payers,
  sum({sql.amount('p.paymoney')})::DECIMAL(20,4) AS paymoney
FROM payments p LEFT JOIN tier t ON p.vip_id = t.vip_id AND p.website = t.website
GROUP BY p.website, t.vip_level"""

SITE_REVENUE_SQL = f"""{sql.with_cleansed('payments', 'sites')}, site AS ({SITES_DIMENSION_SQL}),
a AS (SELECT website, siteid, count(*)::BIGINT AS payments, sum({_AMT})::DECIMAL(20,4) AS paymoney
      FROM payments GROUP BY website, siteid)
SELECT a.website, a.siteid, s.sitename, s.delete AS site_delete, a.payments, a.paymoney
FROM a LEFT JOIN site s ON s.siteid = a.siteid AND s.website = a.website"""

NEW_REGISTRATIONS_DAILY_SQL = f"""{sql.with_cleansed('registrations')}, lr AS ({LATEST_REGISTRATIONS_SQL})
SELECT website, substr(reg_createtime, 1, 10) AS signup_day, regsourcename, count(*)::BIGINT AS members
FROM lr GROUP BY ALL"""

UNRESOLVED_DIMENSION_IDS_SQL = f"""{sql.with_cleansed('members', 'registrations', 'payments', 'bindings', 'ads', 'sites', 'tiers', 'accounts')},
f AS (
  SELECT 'member.ad_id' AS reference, website, ad_id AS id FROM members m
    WHERE NOT EXISTS (SELECT 1 FROM ads d WHERE d.adid = m.ad_id AND d.website = m.website)
  UNION ALL
  SELECT 'registration.websiteid', website, websiteid FROM registrations r
    WHERE NOT EXISTS (SELECT 1 FROM sites d WHERE d.siteid = r.websiteid AND d.website = r.website)
  UNION ALL
  SELECT 'payment.siteid', website, siteid FROM payments p
    WHERE NOT EXISTS (SELECT 1 FROM sites d WHERE d.siteid = p.siteid AND d.website = p.website)
  UNION ALL
  SELECT 'payment.vip_id', website, vip_id FROM payments p
    WHERE NOT EXISTS (SELECT 1 FROM tiers d WHERE d.vip_id = p.vip_id AND d.website = p.website)
  UNION ALL
  SELECT 'binding.bindsource', website, bindsource FROM bindings b
    WHERE NOT EXISTS (SELECT 1 FROM accounts d WHERE d.bind_source = b.bindsource AND d.website = b.website)
)
SELECT reference, website, id, count(*)::BIGINT AS row_count FROM f GROUP BY ALL"""

BINDINGS_PER_ACCOUNT_SQL = f"""{sql.with_cleansed('bindings', 'accounts')},
acc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY bind_source, website
        ORDER BY app_id DESC NULLS LAST, token_secret DESC NULLS LAST, wx_name DESC NULLS LAST, wx_no DESC NULLS LAST,
                 creator DESC NULLS LAST, createtime DESC NULLS LAST) AS rn FROM accounts) WHERE rn = 1),
a AS (SELECT website, bindsource, count(*)::BIGINT AS bindings, count(DISTINCT uid)::BIGINT AS members,
             count(DISTINCT unionid)::BIGINT AS unionids FROM bindings GROUP BY website, bindsource)
SELECT a.website, a.bindsource, acc.wx_name, a.bindings, a.members, a.unionids
FROM a LEFT JOIN acc ON acc.bind_source = a.bindsource AND acc.website = a.website"""

MULTI_BOUND_MEMBERS_SQL = f"""{sql.with_cleansed('bindings')}
SELECT uid, website, count(DISTINCT openid)::BIGINT AS openids, count(DISTINCT unionid)::BIGINT AS unionids
FROM bindings GROUP BY uid, website HAVING count(DISTINCT openid) >= 2"""

PAYER_ACTIVITY_SQL = f"""{sql.with_cleansed('payments')}
SELECT uid, website, min(time) AS first_day, max(time) AS last_day, count(DISTINCT time)::BIGINT AS paying_days
FROM payments GROUP BY uid, website"""

PAYER_RETENTION_SQL = f"""{sql.with_cleansed('payments')},
f AS (SELECT uid, website, min(time) AS cohort_day FROM payments GROUP BY uid, website),
s AS (SELECT website, cohort_day, count(*) AS cohort_payers FROM f GROUP BY website, cohort_day),
d AS (SELECT DISTINCT uid, website, time FROM payments),
a AS (
  SELECT f.website, f.cohort_day,
         date_diff('day', strptime(f.cohort_day, '%Y%m%d'), strptime(d.time, '%Y%m%d'))::INTEGER AS days_since,
         count(*) AS active_payers
  FROM f JOIN d ON f.uid IS NOT DISTINCT FROM d.uid AND f.website IS NOT DISTINCT FROM d.website GROUP BY ALL
)
SELECT a.website, a.cohort_day, days_since, cohort_payers, active_payers, active_payers / cohort_payers AS retention
FROM a JOIN s ON a.website IS NOT DISTINCT FROM s.website AND a.cohort_day = s.cohort_day"""

TIER_UPGRADES_SQL = f"""
SELECT * FROM (
  SELECT uid, website, start_time AS upgrade_day,
         lag(vip_level) OVER w AS from_level, vip_level AS to_level,
         lag(paymoney) OVER w AS paymoney_before, paymoney AS paymoney_after
  FROM ({HISTORY_SQL}) WINDOW w AS (PARTITION BY uid, website ORDER BY start_time)
) WHERE to_level > from_level"""

LONGEST_PAYMENT_STREAK_SQL = f"""{sql.with_cleansed('payments')},
d AS (SELECT DISTINCT uid, website, strptime(time, '%Y%m%d')::DATE AS d FROM payments),
r AS (SELECT *, d - (row_number() OVER (PARTITION BY uid, website ORDER BY d))::INTEGER AS island FROM d),
l AS (SELECT uid, website, island, count(*)::INTEGER AS streak_days, min(d) AS start FROM r GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY uid, website ORDER BY streak_days DESC, start ASC) AS rn FROM l)
SELECT uid, website, strftime(start, '%Y%m%d') AS streak_start, streak_days FROM b WHERE rn = 1"""

APPROX_HEAVY_PAYERS_SQL = f"""{sql.with_cleansed('payments')},
c AS (SELECT uid, website, count(*) AS c FROM payments GROUP BY uid, website),
n AS (SELECT website, count(*) AS n FROM payments GROUP BY website)
SELECT c.uid, c.website, c.c::BIGINT AS count_estimate FROM c JOIN n ON c.website IS NOT DISTINCT FROM n.website
WHERE c.c >= 0.01 * n.n"""

MEMBER_CHURN_SQL = f"""{sql.with_cleansed('payments', 'members')}, lm AS ({LATEST_MEMBERS_SQL}),
p AS (SELECT uid, website, max(time) AS last_payment_day,
             sum(CASE WHEN time < '{LAPSE_SPLIT_DAY}' THEN {_AMT} END)::DECIMAL(20,4) AS total_before
      FROM payments GROUP BY uid, website)
SELECT p.uid, p.website, lm.memberlevel, p.last_payment_day, p.total_before
FROM p LEFT JOIN lm ON lm.uid = p.uid AND lm.website = p.website
WHERE p.last_payment_day < '{LAPSE_SPLIT_DAY}'"""

WECHAT_IDENTITY_GROUPS_SQL = f"""WITH RECURSIVE bindings AS ({sql.cleansed('bindings')}),
e AS (SELECT DISTINCT uid, website, unionid FROM bindings WHERE unionid IS NOT NULL AND uid <> 0),
adj AS (SELECT DISTINCT x.uid AS u1, x.website AS w1, y.uid AS u2, y.website AS w2
        FROM e x JOIN e y ON x.unionid = y.unionid),
reach(u, w, ru, rw) AS (
  SELECT DISTINCT uid, website, uid, website FROM e
  UNION
  SELECT r.u, r.w, a.u2, a.w2 FROM reach r JOIN adj a ON a.u1 = r.ru AND a.w1 IS NOT DISTINCT FROM r.rw
),
g AS (SELECT u, w, ru, rw, row_number() OVER (PARTITION BY u, w ORDER BY ru, rw NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY u, w) AS size FROM reach)
SELECT u AS uid, w AS website, ru AS group_uid, rw AS group_website, size::BIGINT AS group_size FROM g WHERE rn = 1"""


PERSON_VALUE_SQL = f"""{sql.with_cleansed('payments', 'bindings')},
grp AS ({WECHAT_IDENTITY_GROUPS_SQL}),
every AS (SELECT uid, website, time, {_AMT} AS amount, 1 AS paid FROM payments
          UNION ALL SELECT uid, website, NULL, NULL, 0 FROM bindings),
named AS (SELECT e.*, CASE WHEN g.uid IS NULL THEN e.uid ELSE g.group_uid END AS person_uid,
                 CASE WHEN g.uid IS NULL THEN e.website ELSE g.group_website END AS person_website
          FROM every e LEFT JOIN grp g ON g.uid = e.uid AND g.website IS NOT DISTINCT FROM e.website)
SELECT person_uid, person_website, count(DISTINCT (uid, website))::BIGINT AS members,
  (count(DISTINCT website) + max((website IS NULL)::INT))::BIGINT AS websites, sum(paid)::BIGINT AS payments,
  sum(amount)::DECIMAL(20,4) AS paymoney, min(time) AS first_day, max(time) AS last_day
FROM named GROUP BY person_uid, person_website"""

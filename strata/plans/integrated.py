"""Jobs of the integrated layer: current profiles, payer totals, VIP bounds, the wide table.

All of them take (spark, folder of raw log tables) and read every load day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import payments as pay
from strata.operators import profile as P
from strata.operators.cleanse import PAYMENTS, SPEC_BY_TARGET, cleanse
from strata.plans import expected_sql as sql
from strata.plans.sources import cleansed, scratch_warehouse, wide
from strata.sources.colocated import colocate
from strata.sources.logs import read_log


def latest_member_profile(spark: SparkSession, log_dir: str) -> DataFrame:
    """One current profile per member: its greatest cleansed row, whole."""
    return P.latest_members(cleansed(spark, log_dir, "members"))


def member_profile_history(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every member's profile as dated versions, stored by website: what was known of it on any day."""
    wh = scratch_warehouse(spark, "profile-history")
    wh.write_profile_history(P.profile_versions(cleansed(spark, log_dir, "members")))
    return wh.read_profile_history()


def latest_registration(spark: SparkSession, log_dir: str) -> DataFrame:
    """One sign-up per member, with `reg_createtime` and `siteid` renamed."""
    return P.latest_registrations(cleansed(spark, log_dir, "registrations"))


def lifetime_payment(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each payer's payment rows and exact total over all load days."""
    return P.lifetime_payments(cleansed(spark, log_dir, "payments")).select("uid", "website", "payments", "paymoney")


def member_vip_bounds(spark: SparkSession, log_dir: str) -> DataFrame:
    """The VIP tiers a member paid under: greatest id with its attributes, text bounds."""
    return P.vip_bounds(cleansed(spark, log_dir, "payments"), cleansed(spark, log_dir, "tiers"))


def member_wide(spark: SparkSession, log_dir: str) -> DataFrame:
    """Rebuild the wide member table from all days and publish it by website."""
    wh = scratch_warehouse(spark, "member-wide")
    wh.wide.replace(wide(spark, log_dir))
    return wh.wide.read()


def member_wide_zero_filled(spark: SparkSession, log_dir: str) -> DataFrame:
    """The wide table variant: non-payers total 0, unmatched site and VIP ids kept."""
    return wide(spark, log_dir, zero_filled=True)


def member_wide_colocated(spark: SparkSession, log_dir: str, zero_filled: bool = False, buckets: int = 16) -> DataFrame:
    """The wide table from profiles, sign-ups and payments that are reduced to one row per member and
    stored by member first: its joins by member, and any later ones with it, need no shuffle."""
    facts = [cleansed(spark, log_dir, name) for name in ("members", "registrations", "payments", "tiers")]
    sides = [colocate(side, P.MEMBER_KEY, buckets) for side in P.member_sides(*facts)]
    return P.join_member_sides(*sides, *[cleansed(spark, log_dir, name) for name in ("ads", "sites", "tiers")], zero_filled)


def members_without_registration(spark: SparkSession, log_dir: str) -> DataFrame:
    """Members with a profile but no sign-up on the same website."""
    return P.members_without_registration(cleansed(spark, log_dir, "members"), cleansed(spark, log_dir, "registrations"))


def orphan_payments(spark: SparkSession, log_dir: str) -> DataFrame:
    """Payments whose payer has no profile on that website, totalled per payer."""
    return P.orphan_payments(cleansed(spark, log_dir, "members"), cleansed(spark, log_dir, "payments"))


def conflicting_profiles(spark: SparkSession, log_dir: str) -> DataFrame:
    """Members whose profile rows disagree, with the number of versions and their days."""
    return P.conflicting_profiles(cleansed(spark, log_dir, "members"))


def cross_website_members(spark: SparkSession, log_dir: str) -> DataFrame:
    """User ids holding memberships on more than one website."""
    return P.cross_website_members(cleansed(spark, log_dir, "members"))


def deleted_site_members(spark: SparkSession, log_dir: str) -> DataFrame:
    """Members whose sign-up points at a site flagged deleted, with lifetime payments."""
    return wide(spark, log_dir).where(F.col("site_delete") == 1).select("uid", "website", "siteid", "sitename", "paymoney")


def payment_wide(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every payment with its site, tier, sign-up channel and the member's level and ad on its
    load day, published by load day and website."""
    wh = scratch_warehouse(spark, "payment-facts")
    payments = cleanse(read_log(spark, log_dir, PAYMENTS.log), PAYMENTS, keep=("line_no",))
    others = [cleansed(spark, log_dir, t) for t in ("members", "registrations", "ads", "sites", "tiers")]
    wh.write_payment_facts(pay.payment_facts(payments, *others))
    return wh.read_payment_facts()


# Plain-SQL statements of the same results, over the raw logs.


def _greatest(table: str, order: list[str], key=("uid", "website")) -> str:
    by = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(key)} "
        f"ORDER BY {by}) AS rn FROM {table}) WHERE rn = 1"
    )


def _rest(target: str, first=("time",), key=("uid", "website")) -> list[str]:
    cols = SPEC_BY_TARGET[target].output_columns
    return list(first) + [c for c in cols if c not in key and c not in first]


LATEST_MEMBERS_SQL = _greatest("members", _rest("members"))
LATEST_REGISTRATIONS_SQL = (
    "SELECT uid, appkey, appregurl, bdp_uuid, createtime AS reg_createtime, domain, isranreg, regsource, "
    f"regsourcename, websiteid AS siteid, website FROM ({_greatest('registrations', _rest('registrations'))})"
)
ADS_DIMENSION_SQL = _greatest("ads", ["adname"], ("adid", "website"))
SITES_DIMENSION_SQL = _greatest("sites", _rest("sites", first=(), key=("siteid", "website")), ("siteid", "website"))
TIERS_DIMENSION_SQL = _greatest("tiers", _rest("tiers", first=(), key=("vip_id", "website")), ("vip_id", "website"))

LATEST_MEMBER_PROFILE_SQL = f"{sql.with_cleansed('members')} {LATEST_MEMBERS_SQL}"
_START = "substr(time, 1, 4) || '-' || substr(time, 5, 2) || '-' || substr(time, 7, 2)"
MEMBER_PROFILE_HISTORY_SQL = f"""{sql.with_cleansed('members')},
daily AS ({_greatest('members', _rest('members', first=(), key=('uid', 'website', 'time')), ('uid', 'website', 'time'))}),
compared AS (
  SELECT *, row_number() OVER w > 1 AND lag(struct_pack(p := [{', '.join(f'{c}::VARCHAR' for c in _rest('members', first=(), key=('uid', 'website', 'time')))}])) OVER w
    IS NOT DISTINCT FROM struct_pack(p := [{', '.join(f'{c}::VARCHAR' for c in _rest('members', first=(), key=('uid', 'website', 'time')))}]) AS same
  FROM daily WINDOW w AS (PARTITION BY uid, website ORDER BY time)
)
SELECT uid, {', '.join(c for c in SPEC_BY_TARGET['members'].output_columns if c not in ('uid', 'website', 'time'))}, {_START} AS start_time,
  coalesce(lead({_START}) OVER (PARTITION BY uid, website ORDER BY time), '9999-12-31') AS end_time, website
FROM compared WHERE NOT same"""
LATEST_REGISTRATION_SQL = f"{sql.with_cleansed('registrations')} {LATEST_REGISTRATIONS_SQL}"
LIFETIME_PAYMENT_SQL = f"""{sql.with_cleansed('payments')}
SELECT uid, website, count(*)::BIGINT AS payments, sum({sql.amount()})::DECIMAL(20,4) AS paymoney
FROM payments GROUP BY uid, website"""

_VIP_BOUNDS = f"""
SELECT p.uid, p.website, max(t.vip_id) AS vip_id, max(t.vip_level) AS vip_level,
  min(t.start_time) AS vip_start_time, max(t.end_time) AS vip_end_time,
  max(t.last_modify_time) AS vip_last_modify_time, max(t.next_level) AS vip_next_level
FROM payments p JOIN tier t ON p.vip_id = t.vip_id AND p.website = t.website
GROUP BY p.uid, p.website"""

MEMBER_VIP_BOUNDS_SQL = f"""{sql.with_cleansed('payments', 'tiers')},
tier AS ({TIERS_DIMENSION_SQL}), b AS ({_VIP_BOUNDS})
SELECT b.uid, b.vip_id, b.vip_level, b.vip_start_time, b.vip_end_time, b.vip_last_modify_time,
  t.max_free AS vip_max_free, t.min_free AS vip_min_free, b.vip_next_level, t.operator AS vip_operator, b.website
FROM b JOIN tier t ON b.vip_id = t.vip_id AND b.website = t.website"""


def _wide_sql(zero_filled: bool) -> str:
    paymoney = "coalesce(pay.paymoney, 0::DECIMAL(20,4))" if zero_filled else "pay.paymoney"
    siteid = "lr.siteid" if zero_filled else "s.siteid"
    if zero_filled:
        vip = (
            "pay.any_vip_id AS vip_id, b.vip_level, b.vip_start_time, b.vip_end_time, b.vip_last_modify_time, "
            "ta.max_free AS vip_max_free, ta.min_free AS vip_min_free, ta.next_level AS vip_next_level, "
            "ta.operator AS vip_operator"
        )
    else:
        vip = (
            "b.vip_id, b.vip_level, b.vip_start_time, b.vip_end_time, b.vip_last_modify_time, "
            "tb.max_free AS vip_max_free, tb.min_free AS vip_min_free, b.vip_next_level, tb.operator AS vip_operator"
        )
    return f"""{sql.with_cleansed('members', 'registrations', 'payments', 'ads', 'sites', 'tiers')},
lm AS ({LATEST_MEMBERS_SQL}), lr AS ({LATEST_REGISTRATIONS_SQL}),
ad AS ({ADS_DIMENSION_SQL}), site AS ({SITES_DIMENSION_SQL}), tier AS ({TIERS_DIMENSION_SQL}), b AS ({_VIP_BOUNDS}),
pay AS (SELECT uid, website, sum({sql.amount()})::DECIMAL(20,4) AS paymoney, max(vip_id) AS any_vip_id
        FROM payments GROUP BY uid, website)
SELECT lm.uid, lm.ad_id, lm.fullname, lm.iconurl, lm.lastlogin, lm.mailaddr, lm.memberlevel, lm.password,
  {paymoney} AS paymoney, lm.phone, lm.qq, lm.register, lm.regupdatetime, lm.unitname, lm.userip, lm.zipcode,
  lm.time, lr.appkey, lr.appregurl, lr.bdp_uuid, lr.reg_createtime, lr.domain, lr.isranreg, lr.regsource,
  lr.regsourcename, ad.adname, {siteid} AS siteid, s.sitename, s.siteurl, s.delete AS site_delete,
  s.createtime AS site_createtime, s.creator AS site_creator, {vip}, lm.website
FROM lm
LEFT JOIN lr ON lr.uid = lm.uid AND lr.website = lm.website
LEFT JOIN pay ON pay.uid = lm.uid AND pay.website = lm.website
LEFT JOIN b ON b.uid = lm.uid AND b.website = lm.website
LEFT JOIN tier tb ON tb.vip_id = b.vip_id AND tb.website = lm.website
LEFT JOIN tier ta ON ta.vip_id = pay.any_vip_id AND ta.website = lm.website
LEFT JOIN ad ON ad.adid = lm.ad_id AND ad.website = lm.website
LEFT JOIN site s ON s.siteid = lr.siteid AND s.website = lm.website"""


MEMBER_WIDE_SQL = _wide_sql(False)
MEMBER_WIDE_ZERO_FILLED_SQL = _wide_sql(True)


def on_wide(select: str, zero_filled: bool = False) -> str:
    """A statement over the wide table, given as `SELECT ... FROM wide ...`."""
    base = MEMBER_WIDE_ZERO_FILLED_SQL if zero_filled else MEMBER_WIDE_SQL
    head, _, body = base.partition("\nSELECT lm.uid")
    return f"{head},\nwide AS (SELECT lm.uid{body})\n{select}"


DELETED_SITE_MEMBERS_SQL = on_wide("SELECT uid, website, siteid, sitename, paymoney FROM wide WHERE site_delete = 1")

MEMBERS_WITHOUT_REGISTRATION_SQL = f"""{sql.with_cleansed('members', 'registrations')},
lm AS ({LATEST_MEMBERS_SQL})
SELECT uid, website, time, memberlevel FROM lm
WHERE NOT EXISTS (SELECT 1 FROM registrations r WHERE r.uid = lm.uid AND r.website = lm.website)"""

ORPHAN_PAYMENTS_SQL = f"""{sql.with_cleansed('members', 'payments')}
SELECT uid, website, count(*)::BIGINT AS payments, sum({sql.amount()})::DECIMAL(20,4) AS paymoney
FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.uid = p.uid AND m.website = p.website)
GROUP BY uid, website"""

_MEMBER_COLS_NO_TIME = [c for c in SPEC_BY_TARGET["members"].output_columns if c != "time"]
CONFLICTING_PROFILES_SQL = f"""{sql.with_cleansed('members')},
v AS (SELECT {', '.join(_MEMBER_COLS_NO_TIME)}, min(time) AS t0, max(time) AS t1
      FROM members GROUP BY ALL)
SELECT uid, website, count(*)::BIGINT AS versions, min(t0) AS first_time, max(t1) AS last_time
FROM v GROUP BY uid, website HAVING count(*) >= 2"""

CROSS_WEBSITE_MEMBERS_SQL = f"""{sql.with_cleansed('members')},
p AS (SELECT DISTINCT uid, website FROM members WHERE uid <> 0 AND website IS NOT NULL)
SELECT uid, count(*)::BIGINT AS websites, list_sort(list(website)) AS website_list
FROM p GROUP BY uid HAVING count(*) >= 2"""

PAYMENT_WIDE_SQL = f"""{sql.with_cleansed('members', 'registrations', 'ads', 'sites', 'tiers')},
payments AS ({sql.cleansed('payments', keep=('line_no',))}), lr AS ({LATEST_REGISTRATIONS_SQL}),
days AS (SELECT DISTINCT uid, website, time AS day FROM payments),
past AS (SELECT m.*, d.day FROM days d JOIN members m ON m.uid = d.uid AND m.website = d.website AND m.time <= d.day),
profile AS ({_greatest('past', _rest('members'), ('uid', 'website', 'day'))})
SELECT p.line_no, p.uid, {sql.amount('p.paymoney')} AS paymoney, p.siteid,
  (SELECT max(sitename) FROM sites s WHERE s.siteid = p.siteid AND s.website = p.website) AS sitename, p.vip_id,
  (SELECT max(vip_level) FROM tiers t WHERE t.vip_id = p.vip_id AND t.website = p.website) AS vip_level, m.memberlevel, m.ad_id,
  (SELECT max(adname) FROM ads a WHERE a.adid = m.ad_id AND a.website = p.website) AS adname, lr.regsourcename, p.time, p.website
FROM payments p
LEFT JOIN profile m ON m.uid = p.uid AND m.website = p.website AND m.day = p.time
LEFT JOIN lr ON lr.uid = p.uid AND lr.website = p.website"""

"""Reports without a plain-SQL statement, checked against brute-force versions in Python."""

import random
from collections import defaultdict
from datetime import date, timedelta

from helpers import table

from strata.operators import identity, reports


def test_longest_streak_matches_brute_force(spark):
    rng = random.Random(11)
    start = date(2026, 11, 1)
    data = []
    for uid in range(1, 30):
        for _ in range(rng.randint(1, 15)):
            d = start + timedelta(days=rng.randint(0, 20))
            data.append((uid, "1", 1, 1, d.strftime("%Y%m%d"), rng.choice(["a", None])))
    got = {(r.uid, r.website): (r.streak_start, r.streak_days) for r in reports.longest_streak(table(spark, "payments", data)).collect()}
    days = defaultdict(set)
    for uid, _, _, _, d, site in data:
        days[(uid, site)].add(date(int(d[:4]), int(d[4:6]), int(d[6:])))
    for key, ds in days.items():
        best = None
        for d in sorted(ds):
            if d - timedelta(days=1) in ds:
                continue
            n = 1
            while d + timedelta(days=n) in ds:
                n += 1
            if best is None or n > best[1]:
                best = (d.strftime("%Y%m%d"), n)
        assert got[key] == best


def test_identity_groups_match_union_find(spark):
    # Made-up bindings: members on two websites linked through shared union ids.
    rng = random.Random(2)
    data = []
    for i in range(120):
        uid, site = rng.randint(1, 40), rng.choice(["a", "b", None])
        data.append((uid, f"u{rng.randint(1, 50)}", "o", "n", "0", None, None, 1, "20261101", site))
    data.append((0, "u1", "o", "n", "0", None, None, 1, "20261101", "a"))  # uid 0 is left out
    data.append((7, None, "o", "n", "0", None, None, 1, "20261101", "a"))  # no union id
    got = {(r.uid, r.website): (r.group_uid, r.group_website, r.group_size) for r in identity.identity_groups(table(spark, "bindings", data)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for uid, union, *_rest in data:
        site = _rest[-1]
        if union is None or uid == 0:
            continue
        a, b = find(("m", uid, site)), find(("u", union))
        parent[a] = b
    groups = defaultdict(list)
    for node in list(parent):
        if node[0] == "m":
            groups[find(node)].append((node[1], node[2]))
    want = {}
    for members in groups.values():
        smallest = min(members, key=lambda m: (m[0], m[1] is not None, m[1] or ""))
        for m in members:
            want[m] = (smallest[0], smallest[1], len(members))
    assert got == want


def test_ranking_splits_a_hot_group_and_stays_exact(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from strata.operators.marts import rank_within_groups

    rng = random.Random(4)
    # One website holds most members: its group must be ranked across several tasks.
    data = [(i, "hot" if i % 10 else rng.choice(["a", None]), str(rng.randint(0, 5)), rng.choice([None, rng.randint(0, 50)])) for i in range(3000)]
    df = spark.createDataFrame(data, "uid int, website string, memberlevel string, paymoney int")
    order = [F.col("paymoney").desc_nulls_last(), F.col("uid").asc_nulls_last()]
    got = {(r.uid, r.website): r.rownum for r in rank_within_groups(df, ["website", "memberlevel"], order).collect()}
    w = Window.partitionBy("website", "memberlevel").orderBy(*order)
    want = {(r.uid, r.website): r.rownum for r in df.withColumn("rownum", F.row_number().over(w)).collect()}
    assert got == want


def test_payer_reach_is_near_the_exact_count(spark, small_dir):
    from strata.plans import reports
    from strata.plans.sources import cleansed

    payers = {}
    for r in cleansed(spark, small_dir, "payments").select("website", "time", "uid").distinct().collect():
        payers.setdefault(r.website, {}).setdefault(r.time, set()).add(r.uid)
    found = {(r.website, r.first_day, r.last_day): r.payers_estimate for r in reports.payer_reach(spark, small_dir).collect()}
    assert found.keys() == {(w, a, b) for w, days in payers.items() for a in days for b in days if a <= b}
    for (site, first, last), estimate in found.items():
        exact = len(set().union(*(ids for day, ids in payers[site].items() if first <= day <= last)) - {None})
        assert abs(estimate - exact) <= 0.05 * exact

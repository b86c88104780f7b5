"""Member jobs scan little per task, since a task sorts the rows that it reads."""

from strata.plans import jobs
from strata.plans.sources import scratch_warehouse
from strata.session import SCAN_SIZE, small_scans


def test_loads_scan_little_per_task(spark, small_dir, monkeypatch):
    sizes, build = [], jobs.member_wide

    def noted(*tables):
        sizes.append(spark.conf.get(SCAN_SIZE))
        return build(*tables)

    monkeypatch.setattr(jobs, "member_wide", noted)
    wh = scratch_warehouse(spark, "scan-size")
    jobs.bulk_load(wh, small_dir)
    jobs.integrate_day(wh, "20261121")
    assert sizes == ["32m", "32m"]
    assert spark.conf.get(SCAN_SIZE, None) is None


def test_a_size_set_by_the_session_stays(spark):
    spark.conf.set(SCAN_SIZE, "64m")
    try:
        with small_scans(spark):
            assert spark.conf.get(SCAN_SIZE) == "64m"
        assert spark.conf.get(SCAN_SIZE) == "64m"
    finally:
        spark.conf.unset(SCAN_SIZE)

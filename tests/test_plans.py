"""Physical plan checks: no Python UDFs, no cartesian products, pushed filters,
and results independent of the partition count."""

from __future__ import annotations

import pytest

from hydrolens.plans import reports

from compare import same_bag, spark_rows

ALL = [n for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n))
       and getattr(reports, n).__module__ == reports.__name__]
# Jobs whose results are written and read back plan only the read.
READ_ONLY = [n for n in ALL if n not in {
    "load_contracts", "normalize_contracts", "validate_readings", "quarantine_records", "load_errors",
    "load_readings", "load_new_readings", "export_snapshot", "export_all_snapshots", "audit_readings",
}]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_udf_or_cartesian(spark, sf01, name):
    plan = plan_text(getattr(reports, name)(spark, sf01))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, (name, bad)


def test_time_filter_reaches_the_scan(spark, sf01):
    plan = plan_text(reports.slice_at(spark, sf01))
    assert "PushedFilters: [IsNotNull(ts), EqualTo(ts," in plan


def test_projection_is_pruned(spark, sf01):
    plan = plan_text(reports.total_consumption(spark, sf01))
    assert "ReadSchema: struct<ts:timestamp,consumption:int>" in plan


@pytest.mark.parametrize("name", ["consumption_by_zone", "zone_daily_consumption", "charges_by_zone",
                                  "flag_duplicates", "identify_contracts"])
def test_partition_count_does_not_change_results(spark, sf01, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_rows(getattr(reports, name)(spark, sf01))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = spark_rows(getattr(reports, name)(spark, sf01))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert same_bag(a, b)


def test_merge_keeps_undelivered_days_out_of_the_shuffle(spark):
    import datetime as dt
    import os
    import tempfile
    from decimal import Decimal

    from hydrolens.operators import ingest as I
    from hydrolens.schemas import METER_READINGS

    utc = dt.timezone.utc
    day = lambda d: dt.datetime(2025, 5, d, 8, tzinfo=utc)
    # Made-up stored readings on three days and one delivered row on the last.
    stored = spark.createDataFrame(
        [("M1", day(d), 1, "A", "Manual", d, 1, dt.date(2024, 1, 1), Decimal("1.00")) for d in (1, 2, 3)],
        METER_READINGS,
    )
    loaded = spark.createDataFrame(
        [(dt.datetime(2025, 6, 1, tzinfo=utc), 7, "f", 0, "M1", day(3), 2, "B", "Manual", 30, 2,
          dt.date(2024, 1, 1), Decimal("2.00"))],
        "arrived_at timestamp, batch_id bigint, file string, pos int, meter_id string, ts timestamp, "
        "antenna int, model string, status string, register int, consumption int, installed_on date, "
        "charge_usd decimal(12,2)",
    )
    merged = I.merge_readings(stored, loaded)
    got = sorted((r.ts.day, r.register, r.model) for r in merged.collect())
    assert got == [(1, 1, "A"), (2, 2, "A"), (3, 30, "B")]
    plan = plan_text(merged)
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan

    out = os.path.join(tempfile.mkdtemp(prefix="readings-"), "t")
    I.write_readings(merged, out)
    days = sorted(d for d in os.listdir(out) if d.startswith("day="))
    assert days == ["day=2025-05-01", "day=2025-05-02", "day=2025-05-03"]
    back = I.read_readings(spark, out)
    assert sorted((r.ts.day, r.register) for r in back.collect()) == [(1, 1), (2, 2), (3, 30)]

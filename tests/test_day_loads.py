"""Loads that change whole days: replays, late deliveries and dashboard figures.

All meters, readings and deliveries are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from hydrolens.operators import day_loads as N
from hydrolens.schemas import FEED, IOT_ERRORS, METER_READINGS
from hydrolens.session import prepare
from hydrolens.sources import day_tables as T

UTC = dt.timezone.utc
day = lambda d, h=8: dt.datetime(2025, 5, d, h, tzinfo=UTC)


def stored_row(meter, ts, consumption):
    return (meter, ts, 1, "A", "Manual", 10, consumption, dt.date(2024, 1, 1), Decimal("1.00"))


def delivery(batch, *records):
    """Rows of one delivered file: (meter, time, consumption, status)."""
    body = lambda m, t, c, s: json.dumps({
        "CodigoMedidor": m, "FechaHora": f"{t:%Y-%m-%d %H:%M}", "Estado": s, "Antena": 2, "Lectura": 5,
        "ConsumoPeriodo": c, "TarifaUSD": "$2.00", "FechaInstalacion": "2024-01-01",
    })
    return [(batch, dt.datetime(2025, 6, batch, tzinfo=UTC), f"drop/{batch}.json", i, body(*r)) for i, r in enumerate(records)]


STORED = [stored_row("M1", day(1), 5), stored_row("M2", day(1), None), stored_row("M1", day(2), 7), stored_row("M1", day(3), 1)]
ERRORS = [("M9", day(1), "Fault A"), ("M9", day(1), "Fault B"), ("M2", day(4), "")]
FIRST = delivery(1, ("M1", day(2), 70, "Manual"), ("M3", day(2), 4, "Manual"), ("M3", day(2), 4, "Manual"), ("M4", day(2), 1, "Fault A"))
SECOND = delivery(2, ("M1", day(2), 8, "Manual"), ("M5", day(5), 3, "Manual")) + [(2, dt.datetime(2025, 6, 2, tzinfo=UTC), "drop/x.json", 0, "7")]

AFTER = {
    day(1): (5, 2, Decimal("2.50"), 1), day(2): (12, 2, Decimal("6.00"), 2), day(3): (1, 1, Decimal("1.00"), 0),
    day(4): (0, 0, Decimal("0.00"), 1), day(5): (3, 1, Decimal("3.00"), 0),
}


@pytest.fixture()
def tables(spark):
    prepare(spark)
    return spark.createDataFrame(STORED, METER_READINGS), spark.createDataFrame(ERRORS, IOT_ERRORS)


def consumptions(root, stored):
    return sorted((r.meter_id, r.ts.day, r.consumption) for r in N.loaded_readings(root, stored).collect())



@pytest.mark.parametrize("order", ["as delivered", "late", "repeated"])
def test_loads_leave_the_newest_readings_and_their_figures(spark, tables, tmp_path, order):
    stored, errors = tables
    root = str(tmp_path / "loads")
    N.write_first_figures(root, stored, errors)
    loads = {"as delivered": [(0, FIRST), (1, SECOND)], "late": [(0, SECOND), (1, FIRST)],
             "repeated": [(0, FIRST), (0, FIRST), (1, SECOND), (1, SECOND)]}[order]
    for number, rows in loads:
        N.load_deliveries(spark.createDataFrame(rows, FEED), number, root, stored, errors)
    assert consumptions(root, stored) == [
        ("M1", 1, 5), ("M1", 2, 8), ("M1", 3, 1), ("M2", 1, None), ("M3", 2, 4), ("M5", 5, 3)
    ]
    got = {(r.ts.day, r.meters, r.total, r.average, r.meters_with_errors) for r in N.live_figures(spark, root).collect()}
    assert got == {(t.day, m, total, mean, e) for t, (total, m, mean, e) in AFTER.items()}
    found = sorted((r.meter_id, r.ts.day, r.error_type) for r in N.loaded_errors(root, errors).collect())
    assert found == [("M2", 4, ""), ("M3", 2, "DUPLICADO"), ("M4", 2, "Fault A"), ("M9", 1, "Fault A"), ("M9", 1, "Fault B")]
    assert N.loaded_quarantine(spark, root).count() == 1


def test_only_touched_days_are_written_and_unfinished_loads_are_not_read(spark, tables, tmp_path):
    stored, errors = tables
    root = str(tmp_path / "loads")
    N.load_deliveries(spark.createDataFrame(FIRST, FEED), 0, root, stored, errors)
    assert set(T.recorded(spark, root)[N.READINGS]) == {"2025-05-02"}
    before = consumptions(root, stored)
    T.write_days(N.stamped(stored), f"{root}/readings/load=1-cut-short")
    assert consumptions(root, stored) == before


def test_files_that_wait_are_taken_in_a_few_loads(spark, tmp_path):
    from hydrolens.streaming import start_incremental

    prepare(spark)
    rows = [r for n in range(1, 13) for r in delivery(n, ("M1", day(2), n, "Manual"))]
    spark.createDataFrame(rows, FEED).write.partitionBy("batch_id").parquet(str(tmp_path / "feed"))
    stored, errors = spark.createDataFrame([], METER_READINGS), spark.createDataFrame([], IOT_ERRORS)
    out = str(tmp_path / "out")
    start_incremental(spark, str(tmp_path / "feed"), out, str(tmp_path / "checkpoint"), stored, errors, 2).awaitTermination()
    assert consumptions(out, stored) == [("M1", 2, 12)]
    assert len(list((tmp_path / "out" / "loads").glob("load=[0-9]*"))) == 2

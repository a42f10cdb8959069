"""Alerts over deliveries made up for the test, taken one by one and all at once."""

from __future__ import annotations

import datetime as dt

from hydrolens.schemas import FEED, SERVICE_CONTRACTS
from hydrolens.session import prepare
from hydrolens.streaming.alerts import alert_holders, written_alerts

from test_corrections import contract, record
from test_history import rows


def test_alerts_start_and_end_once_however_deliveries_are_grouped(spark, tmp_path):
    prepare(spark)
    contracts = spark.createDataFrame([contract("C1", "M1", "M1", email="a@x"), contract("C2", "M1")], SERVICE_CONTRACTS)
    deliveries = [
        [record(0, "M1", 8, "Fault A"), record(1, "M1", 8), record(2, "M2", 0), record(3, "", 0, "Fault A")],  # a repeat doesn't count
        [record(0, "M1", 0, day=2), record(1, "M2", 8, "Fault B", day=2)],  # M1's is older than the one that decided
        [record(0, "M1", 9, "Fault C", day=3), record(1, "M2", 8, day=3)],
        [record(0, "M1", 10, day=4)],
    ]
    found = []
    for name, loads in {"single": [[0], [1], [2], [3]], "pairs": [[0, 1], [2, 3]], "all": [[0, 1, 2, 3]]}.items():
        out = str(tmp_path / name)
        for number, load in enumerate(loads):
            feed = spark.createDataFrame([r for i in load for r in deliveries[i]], FEED)
            for _ in range(1 + (number == 1)):  # the second load is done again
                alert_holders(feed, number, out, contracts)
        found.append(rows(written_alerts(spark, out).drop("phone")))
    day, hour = (lambda d: dt.datetime(2025, 6, d)), (lambda h: dt.datetime(2025, 5, 1, h))
    want = [(day(1), 1, "M1", c, "fault", hour(8), "Fault A", e) for c, e in (("C1", "a@x"), ("C2", ""))]
    want += [(day(4), 4, "M1", c, "ok", hour(10), "valid", e) for c, e in (("C1", "a@x"), ("C2", ""))]
    want += [(day(2), 2, "M2", None, "fault", hour(8), "Fault B", None), (day(3), 3, "M2", None, "ok", hour(8), "valid", None)]
    assert found == [sorted(want, key=repr)] * 3


def test_waiting_deliveries_are_taken_in_a_few_loads_of_their_own_files(spark, tmp_path):
    from hydrolens.streaming.alerts import ANNOUNCED, delivered, start_alerts

    prepare(spark)
    feed = spark.createDataFrame([record(0, "M1", 8, "Fault A" if d % 2 else "Manual", day=d) for d in range(1, 9)], FEED)
    feed.write.partitionBy("batch_id").parquet(str(tmp_path / "feed"))
    for name in feed.select("arrived_at", "batch_id").orderBy("arrived_at").collect():
        spark.createDataFrame([name], ANNOUNCED).coalesce(1).write.mode("append").parquet(str(tmp_path / "announced"))
    contracts = spark.createDataFrame([contract("C1", "M1")], SERVICE_CONTRACTS)
    out = str(tmp_path / "out")
    start_alerts(spark, str(tmp_path / "announced"), str(tmp_path / "feed"), out, str(tmp_path / "checkpoint"), contracts, 1).awaitTermination()
    assert len(list((tmp_path / "out" / "loads").glob("load=*"))) == 2
    assert written_alerts(spark, out).count() > 0
    landed = spark.read.schema(FEED).parquet(str(tmp_path / "feed"))
    one = delivered(landed, spark.read.schema(ANNOUNCED).parquet(str(tmp_path / "announced")).where("batch_id = 3"))
    assert "PartitionFilters: [isnotnull(batch_id" in one._jdf.queryExecution().executedPlan().toString()

"""Statements, contract versions, unusual and missing readings, and the nightly
refresh on small tables. All meters, contracts and readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hydrolens.operators import contracts as C
from hydrolens.operators import history as H
from hydrolens.operators import readings as R
from hydrolens.plans.refresh import refresh
from hydrolens.schemas import FEED, IOT_ERRORS, METER_ASSIGNMENTS, METER_READINGS, SERVICE_CONTRACTS
from hydrolens.session import prepare

UTC = dt.timezone.utc
at = lambda day, hour=8, month=5: dt.datetime(2025, month, day, hour, tzinfo=UTC)


def reading(meter, ts, consumption=1, register=10, charge="1.50"):
    return (meter, ts, 1, "A", "Manual", register, consumption, dt.date(2024, 1, 1), charge and Decimal(charge))


def contract(cid, zone, *meters, name="Ana"):
    return (cid, "R1", "", name, "Agua SA" if not name else "", "", "", 1, "", "", "", zone, None, 1.0, list(meters))


def rows(df):
    return sorted((tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def contracts(spark):
    prepare(spark)
    return spark.createDataFrame([contract("C1", "North", "M1", "M1"), contract("C2", "", "M2", name="")], SERVICE_CONTRACTS)


def test_readings_are_billed_to_the_owner_at_their_time(spark, contracts):
    readings = spark.createDataFrame([
        reading("M1", at(1)), reading("M1", at(2), None, charge=None), reading("M1", at(3), 5), reading("M1", at(4), 7),
        reading("M1", at(1, 0, 6), 9), reading("M2", at(1), 2), reading("M3", at(1), 4),
    ], METER_READINGS)
    owners = spark.createDataFrame([
        ("M1", at(2), "C1", "North"), ("M1", at(3), "C2", ""), ("M1", at(4), None, "x"), ("M1", at(30), "C9", None), ("M3", at(2), "C1", "North"),
    ], METER_ASSIGNMENTS)
    may, june = dt.date(2025, 5, 1), dt.date(2025, 6, 1)
    assert rows(H.monthly_statements(readings, owners, contracts)) == sorted([
        (may, "C1", "North", "Ana", 1, 1, 0, Decimal("0.00")), (may, "C2", "", "Agua SA", 1, 1, 5, Decimal("1.50")),
        (may, None, None, None, 3, 4, 14, Decimal("6.00")), (june, "C9", None, None, 1, 1, 9, Decimal("1.50")),
    ], key=repr)


def contract_record(pos, arrived, cid, zone, meters=("M1", "M1")):
    body = {"ContratoID": cid, "Categoria": "R1", "Nombre": "Ana", "CI/NIT": 1, "Zona": zone, "Latitud": None, "Longitud": 1.0, "Medidores": meters}
    return (1, at(arrived, 0, 6), "c.json", pos, json.dumps(body))


def test_contract_versions(spark, contracts):
    feed = spark.createDataFrame([
        contract_record(0, 1, "C1", "North"), contract_record(1, 2, "C1", "West"), contract_record(2, 2, "C1", "South"),
        contract_record(3, 3, "C1", "South"), contract_record(4, 4, "C1", "North"), contract_record(5, 5, "C1", "North", ["M1"]),
        contract_record(6, 2, "C7", "East"), contract_record(7, 2, "", "East"),
    ], FEED)
    cleaned = C.clean_contracts(feed)
    found = H.contract_history(contracts, cleaned)
    june = lambda d: dt.datetime(2025, 6, d)
    assert rows(found.select("contract_id", "version", "valid_from", "valid_to", "zone", F.size("meters"))) == sorted([
        ("C1", 1, None, june(2), "North", 2), ("C1", 2, june(2), june(4), "South", 2), ("C1", 3, june(4), june(5), "North", 2),
        ("C1", 4, june(5), None, "North", 1), ("C2", 1, None, None, "", 1), ("C7", 1, june(2), None, "East", 2),
    ], key=repr)
    newest = found.where("valid_to IS NULL").select(*SERVICE_CONTRACTS.names)
    assert rows(newest) == rows(C.upsert_contracts(contracts, cleaned))


def test_unusual_consumption_needs_enough_readings_and_more_than_the_factor(spark):
    usual = [reading("M1", at(d), c) for d, c in enumerate([2, 2, 2, 4, 4, 4, 15, 16, 3, 3], 1)]  # median 3.5 of the ten
    few = [reading("M2", at(d), 100 if d == 9 else 1) for d in range(1, 10)]
    zero = [reading("M3", at(d), 1 if d == 11 else 0 if d < 11 else None) for d in range(1, 14)]
    other_hour = [reading("M1", at(1, 16), 900)]
    found = H.unusual_consumption(spark.createDataFrame(usual + few + zero + other_hour, METER_READINGS), 5, 10)
    assert rows(found) == [("M3", dt.datetime(2025, 5, 11, 8), 1, 0.0, 11)]
    lower = H.unusual_consumption(spark.createDataFrame(usual, METER_READINGS), 4, 10)
    assert rows(lower) == [("M1", dt.datetime(2025, 5, 7, 8), 15, 3.5, 10), ("M1", dt.datetime(2025, 5, 8, 8), 16, 3.5, 10)]


def test_missing_registers_lie_between_their_neighbours(spark, contracts):
    readings = spark.createDataFrame([
        reading("M1", at(1, 16), register=10), reading("M1", at(2, 16), register=40), reading("M1", at(3, 4), register=5),
    ], METER_READINGS)
    found = {r[1]: r[2:] for r in rows(H.estimate_missing_readings(contracts, readings, "2025-05-01", "2025-05-03"))}
    t = lambda d, h: dt.datetime(2025, 5, d, h)
    assert found == {
        t(1, 0): (None, t(1, 16), None), t(1, 8): (None, t(1, 16), None), t(2, 0): (t(1, 16), t(2, 16), 20.0),
        t(2, 8): (t(1, 16), t(2, 16), 30.0), t(3, 0): (t(2, 16), t(3, 4), None), t(3, 8): (t(3, 4), None, None),
        t(3, 16): (t(3, 4), None, None),
    }


def test_refresh_goes_on_after_its_last_step_and_repeats_itself(spark, contracts, tmp_path):
    readings = spark.createDataFrame([reading("M1", at(1), 5), reading("M9", at(1), 5)], METER_READINGS)
    errors = spark.createDataFrame([("M2", at(2), "Fault A"), ("M2", at(2, 16), "Fault B")], IOT_ERRORS)
    contract_feed = spark.createDataFrame([contract_record(0, 1, "C3", "East", ["M9"])], FEED)
    record = {"CodigoMedidor": "M1", "FechaHora": "2025-05-01 08:00", "Estado": "Manual", "ConsumoPeriodo": 7, "FechaInstalacion": "2024-01-01"}
    reading_feed = spark.createDataFrame([(1, at(1, 0, 6), "r.json", 0, json.dumps(record))], FEED)
    day = lambda d: dt.date(2025, 5, d)
    want = [("", day(2), 0, 0, 1), ("East", day(1), 1, 5, 0), ("North", day(1), 2, 14, 0)]
    *tables, report = refresh(contract_feed, contracts, reading_feed, readings, errors, str(tmp_path / "run"))
    assert rows(report) == want
    stopped = refresh(contract_feed, contracts.limit(0), reading_feed.limit(0), readings, errors, str(tmp_path / "run"))
    assert rows(stopped[-1]) == want  # all steps were finished, so none ran again
    again = refresh(contract_feed, tables[0], reading_feed, tables[1], tables[2], str(tmp_path / "again"))
    assert [rows(x) for x in again] == [rows(x) for x in (*tables, report)]


def test_a_stuck_meter_is_spread_over_tasks(spark):
    """One (meter, register) with most rows must not fill one task of the join."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k) for k in settings}
    rows_of_one = spark.range(0, 60_000, 1, 12).select(
        F.when(F.col("id") % 3 > 0, F.lit("M1")).otherwise(F.concat(F.lit("M"), "id")).alias("meter_id"),
        F.lit(5).alias("register"), F.concat(F.lit("f"), F.col("id") % 7).alias("file"), F.col("id").cast("int").alias("pos"),
    )
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        flagged = R.repeated_registers(rows_of_one)
        found = flagged.select("meter_id", "repeated", F.spark_partition_id().alias("task")).collect()
        sizes = Counter(r.task for r in found if r.meter_id == "M1")
        assert sizes.total() == 40_000 and max(sizes.values()) < 20_000
        assert sum(not r.repeated for r in found) == 20_001
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)

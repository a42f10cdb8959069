"""Hand-built cases for the dashboard, search, geometry and tariff operators.

Holders, meters and readings here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hydrolens.functions.geometry import contains
from hydrolens.operators import dashboard as D
from hydrolens.operators import geo as G
from hydrolens.operators import metering as M
from hydrolens.operators import search as S
from hydrolens.schemas import METER_READINGS, SERVICE_CONTRACTS, IOT_ERRORS, SEARCH_TERMS

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 4, 1, 0, tzinfo=UTC)
T1 = dt.datetime(2025, 4, 1, 8, tzinfo=UTC)
T2 = dt.datetime(2025, 4, 1, 16, tzinfo=UTC)
INSTALLED = dt.date(2023, 6, 1)


def contract(cid, name, zone, desc, meters):
    return (cid, "R1", desc, name, "", "a@example.com", "700", 1, "Casa", "B", "D1", zone, -17.4, -66.2, meters)


@pytest.fixture(scope="module")
def contracts(spark):
    return spark.createDataFrame([
        contract("C1", "Holder A", "NORTH", " residencial ", ["M2", "M1"]),
        contract("C2", "Holder A", "SOUTH", "semi-industrial", ["M3"]),
        contract("C3", "Holder B", "EAST", "", None),
    ], SERVICE_CONTRACTS)


@pytest.fixture(scope="module")
def readings(spark):
    def r(meter, ts, consumption, model="A", status="Automatico (Bien)"):
        return (meter, ts, 1, model, status, 100, consumption, INSTALLED, Decimal("26.68"))
    return spark.createDataFrame([
        r("M1", T0, 100), r("M2", T0, 50, model="B", status="Manual"), r("M3", T0, 0, model=""),
        r("M9", T0, 25), r("M3", T1, 12),
    ], METER_READINGS)


@pytest.fixture(scope="module")
def errors(spark):
    rows = [("M1", T1, "Fault A"), ("M1", T1, "DUPLICADO"), ("M2", T1, "Sin estado"),
            ("M1", T2, "PARSE_ERROR"), ("M2", T2, "PARSE_ERROR"), ("M3", T2, "Fault A"), ("M9", T2, "PARSE_ERROR"),
            ("M9", T0, "")]
    return spark.createDataFrame(rows, IOT_ERRORS)


def one(df):
    return df.collect()[0][0]


def test_totals_at_a_time(readings, errors):
    assert one(D.total_consumption(readings, "2025-04-01 00:00")) == 175
    assert one(D.average_consumption(readings, "2025-04-01 00:00")) == 43.75
    assert one(D.meters_reporting(readings, "2025-04-01 00:00")) == 4
    assert one(D.meters_with_errors(errors, "2025-04-01 00:00")) == 1
    assert one(D.total_consumption(readings, "2025-04-01 16:00")) == 0
    assert one(D.average_consumption(readings, "2025-04-01 16:00")) == 0
    assert one(D.meters_with_errors(errors, "2025-04-01 16:00")) == 4


def test_malformed_time_is_an_error(readings):
    with pytest.raises(ValueError):
        D.slice_at(readings, "yesterday")


def test_by_zone_and_category(contracts, readings):
    zones = {r.zone: r.total for r in D.consumption_by_zone(contracts, readings, "2025-04-01 00:00").collect()}
    assert zones == {"NORTH": 150, "SOUTH": 0}
    cats = {r.label: r.total for r in D.consumption_by_category(contracts, readings, "2025-04-01 00:00").collect()}
    assert cats == {"Residencial": 150, "Semi-Industrial": 0}
    labels = [r.label for r in D.distinct_categories(contracts).collect()]
    assert labels == ["", "Residencial", "Semi-Industrial"]


def test_errors_by_zone_counts_meters(contracts, errors):
    got = {r.zone: r.faulty_meters for r in D.errors_by_zone(contracts, errors, "2025-04-01 08:00").collect()}
    assert got == {"NORTH": 2}


def test_models_and_top_errors(readings, errors):
    models = {r.label: r.readings for r in D.model_usage(readings, "2025-04-01 00:00").collect()}
    assert models == {"A": 2, "B": 1, "DESCONOCIDO": 1}
    top = [(r.error_type, r.errors) for r in D.top_errors(errors, "2025-04-01 16:00").collect()]
    assert top == [("PARSE_ERROR", 3), ("Fault A", 1)]


def test_recent_days(readings):
    got = [(r.day, r.total) for r in D.recent_daily_consumption(readings, 15).collect()]
    assert got == [(dt.date(2025, 4, 1), 187)]


def test_dashboard_summary_fills_empty_slots(readings, errors):
    rows = D.dashboard_summary(readings, errors, "2025-03-31 16:00", "2025-04-01 16:00").orderBy("ts").collect()
    assert [(r.total, r.meters, r.meters_with_errors) for r in rows] == [(0, 0, 0), (175, 4, 1), (12, 1, 2), (0, 0, 4)]


def test_contract_detail_outcomes(spark, contracts, readings):
    terms = spark.createDataFrame([
        (1, T0, "Holder A"), (2, T0, "M3"), (3, T0, " C3 "), (4, T0, ""),
    ], SEARCH_TERMS)
    got = {r.search_id: r for r in S.contract_detail(terms, contracts, readings, "2025-04-01 00:00").collect()}
    assert got[1].contract_id == "C1" and got[1].outcome == "found"
    assert [x.meter_id for x in got[1].readings] == ["M2", "M1"]
    assert got[2].outcome == "no contract"
    assert got[3].outcome == "no meters"
    assert got[4].outcome == "no contract"
    later = S.contract_detail(terms.filter("search_id = 1"), contracts, readings, "2025-04-01 08:00").collect()
    assert later[0].outcome == "no readings"


def test_identify_contracts_tiers(spark, contracts, readings):
    terms = spark.createDataFrame([(1, T0, "Holder A"), (2, T0, "M3"), (3, T0, "nobody")], SEARCH_TERMS)
    at0 = S.identify_contracts(terms, contracts, readings, "2025-04-01 00:00").collect()
    assert sorted((r.search_id, r.contract_id) for r in at0 if r.search_id == 1) == [(1, "C1"), (1, "C2")]
    assert [(r.search_id, r.contract_id) for r in at0 if r.search_id == 2] == [(2, "C2")]
    assert [(r.search_id, r.contract_id) for r in at0 if r.search_id == 3] == [(3, None)]
    at1 = S.identify_contracts(terms.filter("search_id = 1"), contracts, readings, "2025-04-01 08:00").collect()
    assert [(r.search_id, r.contract_id) for r in at1] == [(1, "C2")]


def test_nested_readings_format(contracts, readings):
    row = S.contract_readings_nested(contracts, readings, "2025-04-01 00:00").filter("contract_id = 'C2'").collect()[0]
    r = row.readings[0]
    assert (r.model, r.ts, r.charge) == ("Unknown", "2025-04-01 00:00", "$26.68")


SQUARE = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
INSIDE_HALF_OPEN = [(2, 2), (0, 2), (2, 0), (0, 0)]
OUTSIDE_HALF_OPEN = [(5, 2), (4, 2), (2, 4), (4, 4)]


def test_square_containment(spark):
    ring = F.array(*[F.struct(F.lit(x).alias("lon"), F.lit(y).alias("lat")) for x, y in SQUARE])
    pts = spark.createDataFrame([(float(x), float(y)) for x, y in INSIDE_HALF_OPEN + OUTSIDE_HALF_OPEN], "x double, y double")
    rows = pts.select("x", "y", contains(ring, F.col("x"), F.col("y"), False).alias("half"),
                      contains(ring, F.col("x"), F.col("y"), True).alias("edges")).collect()
    half = {(r.x, r.y) for r in rows if r.half}
    edges = {(r.x, r.y) for r in rows if r.edges}
    assert half == {(float(x), float(y)) for x, y in INSIDE_HALF_OPEN}
    assert edges == {(float(x), float(y)) for x, y in INSIDE_HALF_OPEN + OUTSIDE_HALF_OPEN} - {(5.0, 2.0)}


def test_assign_district_with_closed_and_open_rings(spark):
    square = [{"lon": x, "lat": y} for x, y in SQUARE]
    closed = square + [square[0]]
    bounds = spark.createDataFrame([(" d1 ", square), ("D2", [{"lon": x + 4, "lat": y} for x, y in SQUARE] + [{"lon": 4.0, "lat": 0.0}])],
                                   "name string, ring array<struct<lon:double,lat:double>>")
    pts = spark.createDataFrame([
        contract("P1", "x", "z", "", []), contract("P2", "x", "z", "", []), contract("P3", "x", "z", "", []),
    ], SERVICE_CONTRACTS)
    pts = pts.withColumn("lat", F.when(F.col("contract_id") == "P3", F.lit(None)).otherwise(F.lit(2.0))).withColumn(
        "lon", F.when(F.col("contract_id") == "P1", F.lit(1.0)).otherwise(F.lit(4.0))
    )
    got = sorted((r.contract_id, r.district) for r in G.assign_district(pts, bounds).collect())
    assert got == [("P1", "D1"), ("P2", "D2"), ("P3", None)]
    assert closed[0] == closed[-1]


@pytest.mark.parametrize("c,charge", [(-5, "16.74"), (0, "16.74"), (1, "16.84"), (100, "26.68"), (190, "35.63"),
                                      (250, "41.59"), (380, "54.52"), (650, "81.36"), (1300, "145.98"), (2000, "145.98")])
def test_tariff_examples(spark, c, charge):
    df = spark.createDataFrame([("M", T0, c)], "meter_id string, ts timestamp, consumption int")
    assert M.rate_readings(df).collect()[0].charge == Decimal(charge)


def test_tariff_is_monotone_and_bounded(spark):
    df = spark.range(-10, 1400).selectExpr("'M' as meter_id", "current_timestamp() as ts", "cast(id as int) as consumption")
    charges = [r.charge for r in M.rate_readings(df).orderBy("consumption").collect()]
    assert charges == sorted(charges)
    assert min(charges) == Decimal("16.74") and max(charges) == Decimal("145.98")


def test_cumulative_register_runs_across_days(spark):
    rows = [("M", dt.datetime(2025, 5, d, h, tzinfo=UTC), 1, "A", "Manual", 0, c, INSTALLED, None)
            for d, h, c in [(1, 0, 5), (1, 8, None), (2, 0, 7), (3, 16, 1)]]
    df = spark.createDataFrame(rows, METER_READINGS)
    assert [r.running for r in M.cumulative_register(df).orderBy("ts").collect()] == [5, 5, 12, 13]


def test_clean_lookup_picks_rows_and_drops_incomplete(spark):
    from hydrolens.operators.lookup_tables import clean_lookup
    sheet = spark.createDataFrame([(1, "title", None), (2, "Casa", "x"), (3, None, "y"), (4, "Taller", "z")],
                                  "row_no int, a string, b string")
    got = [(r.row_no, r.kind) for r in clean_lookup(sheet, 2, 4, {"a": "kind"}).orderBy("row_no").collect()]
    assert got == [(2, "Casa"), (4, "Taller")]


def test_audit_log_ids_are_stable(spark):
    from hydrolens.operators.readings import audit_log
    findings = spark.createDataFrame(
        [("f", 0, "M1", T0, "Estado inválido: x", "X", 5, Decimal("1.00"))],
        "file string, pos int, meter_id string, ts timestamp, description string, status_code string, "
        "register int, charge_usd decimal(12,2)",
    )
    a = audit_log(findings, "2025-06-01 00:00").collect()[0]
    b = audit_log(findings, "2025-06-02 00:00").collect()[0]
    assert a.id == b.id and len(a.id) == 64 and a.status == "X"


def test_daily_error_rate_counts_meters_once_per_zone(spark):
    contracts = spark.createDataFrame([
        contract("C1", "Holder A", "NORTH", "x", ["M1", "M1", "M2"]),
        contract("C2", "Holder B", "SOUTH", "x", ["M1"]),
    ], SERVICE_CONTRACTS)
    day1, day2 = dt.datetime(2025, 5, 1, 8, tzinfo=UTC), dt.datetime(2025, 5, 2, 8, tzinfo=UTC)
    readings = spark.createDataFrame(
        [(m, t, 1, "A", "Manual", 0, 1, INSTALLED, None) for m, t in [("M1", day1), ("M2", day1), ("M9", day1)]],
        METER_READINGS,
    )
    errors = spark.createDataFrame(
        [("M1", day1, "Fuga"), ("M1", day1, "DUPLICADO"), ("M2", day2, "Fuga"), ("M9", day1, "Fuga")], IOT_ERRORS
    )
    got = {(r.zone, r.day.day): (r.readings, r.errors, r.rate)
           for r in M.daily_error_rate(contracts, readings, errors).collect()}
    assert got == {
        ("NORTH", 1): (2, 2, 1.0),
        ("NORTH", 2): (0, 1, None),
        ("SOUTH", 1): (1, 2, 2.0),
    }


def test_register_runs_cross_days_and_restart_after_a_change(spark):
    t = lambda d, h, m=0: dt.datetime(2025, 5, d, h, m, tzinfo=UTC)
    rows = [
        (1, "M", t(1, 22), 10), (1, "M", t(1, 23), 10), (1, "M", t(2, 0), 10),
        (1, "M", t(2, 1), 11),
        (1, "M", t(2, 2), 10), (1, "M", t(2, 3), 10),
        (1, "N", t(2, 3), 7),
        (2, "M", t(2, 4), 10),
    ]
    events = spark.createDataFrame(rows, "batch_id bigint, meter_id string, ts timestamp, register int")
    got = sorted(
        (r.batch_id, r.meter_id, r.register, r.first_ts, r.last_ts, r.readings)
        for r in M.register_runs(events, ["batch_id", "meter_id"], 2).collect()
    )
    naive = lambda *a: t(*a).replace(tzinfo=None)
    assert got == [
        (1, "M", 10, naive(1, 22), naive(2, 0), 3),
        (1, "M", 10, naive(2, 2), naive(2, 3), 2),
    ]


def test_model_changes_skip_blank_models_and_cross_days(spark):
    t = lambda d, h: dt.datetime(2025, 5, d, h, tzinfo=UTC)
    rows = [("M", t(d, h), 1, m, "Manual", 0, 1, INSTALLED, None)
            for d, h, m in [(1, 0, "A"), (1, 8, None), (1, 16, ""), (2, 0, "B"), (2, 8, "B"), (3, 0, "A")]]
    rows.append(("N", t(1, 0), 1, "A", "Manual", 0, 1, INSTALLED, None))
    got = sorted((r.meter_id, r.ts.day, r.ts.hour, r.prev_ts.day, r.old_model, r.new_model)
                 for r in M.meter_model_changes(spark.createDataFrame(rows, METER_READINGS)).collect())
    assert got == [("M", 2, 0, 1, "A", "B"), ("M", 3, 0, 2, "B", "A")]


def test_a_busy_snapshot_is_split_and_small_ones_stay_in_one_file(spark, tmp_path):
    from hydrolens.operators.exports import write_by_label

    labels = [("busy", f"C{i}") for i in range(400)] + [(f"small {i}", "C1") for i in range(40)]
    snaps = spark.createDataFrame(labels, "snapshot string, contract_id string")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1b")
    try:
        write_by_label(snaps.repartition(6), str(tmp_path / "out"), most=100)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = {d.name: len(list(d.glob("*.json"))) for d in (tmp_path / "out").iterdir() if d.is_dir()}
    assert 1 < files.pop("snapshot=busy") <= 4
    assert len(files) == 40 and set(files.values()) == {1}
    assert spark.read.json(str(tmp_path / "out")).count() == len(labels)

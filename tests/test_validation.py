"""Validation outcomes on hand-built delivery files, odd records included.

All meters, times and readings below are made up for the test.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from hydrolens.operators import readings as R
from hydrolens.operators import ingest as I
from hydrolens.schemas import IOT_ERRORS, METER_READINGS
from hydrolens.session import prepare

T0, T1, T2 = "2025-04-01 00:00", "2025-04-01 08:00", "2025-04-01 16:00"

BASE = {
    "Antena": 1, "Modelo": "A", "Estado": "Automatico (Bien)", "Lectura": 100,
    "ConsumoPeriodo": 100, "TarifaUSD": "$26.68", "FechaInstalacion": "2023-06-01",
}


def rec(meter, time, **change):
    r = dict(BASE, CodigoMedidor=meter, FechaHora=time)
    for k, v in change.items():
        if v is _MISSING:
            r.pop(k, None)
        else:
            r[k] = v
    return json.dumps(r)


_MISSING = object()

FILE_A = [
    rec("M1", T0),
    rec("M1", T0),
    rec("M1", T0),
    rec("M2", T0, Estado=" Manual\t", ConsumoPeriodo=50, Modelo="B"),
    rec("M1", T1, Estado="Fault A"),
    rec("M1", T1),
    rec("M2", T1, Estado=_MISSING),
    rec("M1", T2, Estado=None),
    rec("M2", T2, Lectura="12.7"),
    rec("M2", "yesterday"),
    "7",
]
FILE_B = [
    rec("M3", T0, Antena=_MISSING, Modelo=_MISSING, Lectura=_MISSING, ConsumoPeriodo=_MISSING, TarifaUSD=_MISSING),
    rec("M3", "2025-4-1 8:0", ConsumoPeriodo=12.7),
    rec("M3", T2, Estado="Fault A", Lectura="x"),
    rec("M9", T0, ConsumoPeriodo=25),
    rec("M9", T1, FechaInstalacion=_MISSING),
    rec("M9", T2, Antena=None),
]
# A delivery whose last element was cut off: the whole file is unreadable.
FILE_C = [rec("M5", T0), '{"CodigoMedidor": "M5", "FechaHo']

EXPECTED = {
    ("a", 0): "valid", ("a", 1): "DUPLICADO", ("a", 2): "DUPLICADO", ("a", 3): "valid",
    ("a", 4): "Fault A", ("a", 5): "DUPLICADO", ("a", 6): "Sin estado", ("a", 7): "PARSE_ERROR",
    ("a", 8): "PARSE_ERROR", ("a", 9): "quarantine", ("a", 10): "quarantine",
    ("b", 0): "valid", ("b", 1): "valid", ("b", 2): "Fault A", ("b", 3): "valid",
    ("b", 4): "PARSE_ERROR", ("b", 5): "PARSE_ERROR",
    ("c", 0): "quarantine", ("c", 1): "quarantine",
}


@pytest.fixture(scope="module")
def feed(spark):
    rows = []
    for name, bodies, batch in (("a", FILE_A, 1), ("b", FILE_B, 1), ("c", FILE_C, 2)):
        for pos, body in enumerate(bodies):
            rows.append((batch, f"2025-04-02 0{batch}:00:00", name, pos, body))
    df = spark.createDataFrame(rows, "batch_id bigint, arrived string, file string, pos int, body string")
    return df.selectExpr("batch_id", "to_timestamp(arrived) as arrived_at", "file", "pos", "body")


def test_outcomes(feed):
    got = {(r.file, r.pos): r.outcome for r in R.validate_readings(feed).collect()}
    assert got == EXPECTED


def test_counts_add_up(feed):
    summary = {r.file: r for r in I.ingest_summary(R.classify(feed)).collect()}
    total = summary[None]
    assert (total.records, total.valid, total.errors, total.quarantined, total.unreadable) == (19, 5, 10, 4, 1)
    for r in summary.values():
        assert r.records == r.valid + r.errors + r.quarantined


def test_typed_valid_rows(feed):
    valid = {(r.meter_id, r.ts.strftime("%H:%M")): r for r in R.valid_rows(R.classify(feed)).collect()}
    m3 = valid[("M3", "00:00")]
    assert (m3.antenna, m3.model, m3.register, m3.consumption, float(m3.charge_usd)) == (0, "", 0, 0, 0.0)
    assert valid[("M3", "08:00")].consumption == 12
    assert valid[("M2", "00:00")].status == "Manual"


def test_error_set_collapses_repeats(spark, feed):
    empty = spark.createDataFrame([], "meter_id string, ts timestamp, error_type string")
    errors = I.load_errors(feed, empty).collect()
    assert len(errors) == 9


def test_quarantine_keeps_origin(feed):
    q = {(r.file, r.pos): r for r in R.quarantine_rows(R.classify(feed)).collect()}
    assert set(q) == {("a", 9), ("a", 10), ("c", 0), ("c", 1)}
    assert q[("a", 10)].raw == "7"
    assert len({r.reason for r in q.values()}) == 3


def test_duplicate_flags(feed):
    flags = {(r.file, r.pos): (r.dup, r.dup_global) for r in R.flag_duplicates(feed).collect()}
    assert flags[("a", 1)] == (True, True)
    assert flags[("a", 0)] == (False, False)
    assert flags[("b", 0)] == (False, False)


def test_bloom_filter_has_no_false_negatives(feed):
    exact = {(r.file, r.pos): r.dup for r in R.flag_duplicates(feed).collect()}
    approx = {(r.file, r.pos): r.flagged for r in I.approx_duplicate_filter(feed).collect()}
    assert set(exact) == set(approx)
    assert all(approx[k] for k, d in exact.items() if d)


def test_reload_changes_nothing(spark, feed):
    stored = spark.createDataFrame([], R.valid_rows(R.classify(feed)).select(
        "meter_id", "ts", "antenna", "model", "status", "register", "consumption", "installed_on", "charge_usd"
    ).schema)
    once = I.merge_readings(stored, R.valid_rows(R.classify(feed)))
    twice = I.merge_readings(once, R.valid_rows(R.classify(feed)))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == 5


def test_bloom_filter_against_exact_flags_on_the_whole_feed(spark, sf01):
    from pyspark.sql import functions as F
    from hydrolens.plans import reports

    exact = reports.flag_duplicates(spark, sf01).select("file", "pos", "dup")
    approx = reports.approx_duplicate_filter(spark, sf01).select("file", "pos", "flagged")
    both = exact.join(approx, ["file", "pos"], "full_outer")
    per_file = both.groupBy("file").agg(
        F.count_if(F.col("dup").isNull() | F.col("flagged").isNull()).alias("unmatched"),
        F.count_if(F.col("dup") & ~F.col("flagged")).alias("missed"),
        F.count_if(~F.col("dup")).alias("firsts"),
        F.count_if(~F.col("dup") & F.col("flagged")).alias("false_flags"),
    ).collect()
    assert per_file
    assert all(r.unmatched == 0 and r.missed == 0 for r in per_file)
    assert all(r.false_flags <= 0.001 * r.firsts for r in per_file)


def test_delay_profile_against_exact_quantiles(spark, sf01):
    import math

    from hydrolens.plans import reports
    from hydrolens.sources.tables import read_table

    got = {r.batch_id: r for r in reports.delivery_delay_profile(spark, sf01).collect()}
    keyed = R.usable(read_table(spark, sf01, "reading_feed")).select("batch_id", "arrived_at", "ts").collect()
    lags = {}
    for r in keyed:
        lags.setdefault(r.batch_id, []).append((r.arrived_at - r.ts).total_seconds() / 3600)
    assert set(got) == set(lags)
    eps = 1 / I.DELAY_ACCURACY
    for batch, values in lags.items():
        values.sort()
        n = len(values)
        row = got[batch]
        assert row.records == n
        assert math.isclose(row.min_hours, values[0]) and math.isclose(row.max_hours, values[-1])
        for q, v in ((0.5, row.median_hours), (0.95, row.p95_hours)):
            lo = values[max(0, math.floor((q - eps) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + eps) * n))]
            assert lo - 1e-9 <= v <= hi + 1e-9, (batch, q, v, lo, hi)


# The records below are made up, broken ones included.
READING = '{"CodigoMedidor": "M1", "FechaHora": "2025-06-01 08:00", "Estado": "Manual", "FechaInstalacion": "2023-06-01", "Lectura": %d}'


def _feed(spark, rows):
    """Rows (batch, file, pos, body) as a feed table."""
    return spark.createDataFrame(rows, "batch_id long, file string, pos int, body string").withColumn(
        "arrived_at", F.timestamp_seconds("batch_id")
    )


def test_text_after_a_record_makes_its_file_unreadable(spark):
    prepare(spark)
    bodies = {"a": READING % 1 + " garbage", "b": READING % 1 + "}", "c": "7, 8", "d": READING % 1,
              "e": '{"CodigoMedidor": "M0", "CodigoMedidor": "M1", "FechaHora": "2025-06-01 08:00", "Estado": "Manual", "FechaInstalacion": "2023-06-01"}'}
    out = R.validate_readings(_feed(spark, [(1, f, 0, b) for f, b in bodies.items()]))
    assert {r.file: r.outcome for r in out.collect()} == {
        "a": "quarantine", "b": "quarantine", "c": "quarantine", "d": "valid", "e": "valid"
    }


def test_appending_loader_stores_each_new_key_once(spark, tmp_path):
    prepare(spark)
    feed = _feed(spark, [(1, "a", 0, READING % 5), (1, "b", 0, READING % 6), (2, "c", 0, READING % 7)])
    stored = spark.createDataFrame([], METER_READINGS)
    errors = spark.createDataFrame([], IOT_ERRORS)
    for run, outcomes in enumerate([["valid", "valid", "DUPLICADO"], ["DUPLICADO"] * 3]):
        got, paths = I.load_new_readings(feed, stored, errors, str(tmp_path / f"run{run}"))
        assert [r.outcome for r in got.orderBy("file").collect()] == outcomes
        stored, errors = I.read_readings(spark, paths["readings"]), spark.read.schema(IOT_ERRORS).parquet(paths["errors"])
        assert [(r.meter_id, r.register) for r in stored.collect()] == [("M1", 6)]
        assert [r.error_type for r in errors.collect()] == ["DUPLICADO"]


def test_repeats_are_found_without_sorting_all_records(spark):
    prepare(spark)
    rows = [("a.json", i, rec(m, t)) for i, (m, t) in enumerate([("M1", T0), ("M2", T0), ("M1", T0), ("M1", T1), ("M1", T0)])]
    feed = spark.createDataFrame(rows + [("b.json", 0, rec("M1", T0))], "file string, pos int, body string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = R.classify(feed)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert {(r.file, r.pos) for r in found.collect() if r.outcome == R.DUPLICATE} == {("a.json", 2), ("a.json", 4)}
        assert {r.dup for r in found.collect()} == {True, False}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_strip_takes_white_space_of_every_kind_off_both_ends(spark):
    from hydrolens.functions.text import WHITESPACE, strip

    texts = [f"{c}{c} a{c}b {c}" for c in WHITESPACE] + [WHITESPACE, "", "Manual", None]
    stripped = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("t", strip(F.col("t")).alias("s"))
    assert "regexp" not in stripped._jdf.queryExecution().optimizedPlan().toString()
    assert [r.s for r in stripped.collect()] == [t if t is None else t.strip() for t in texts]

"""Corrected bills, recovered readings, customers, search suggestions and suspect
categories on small tables. All contracts, searches and readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hydrolens.operators import categories, corrections, customers, suggestions
from hydrolens.operators import day_loads as N
from hydrolens.operators.groups import components
from hydrolens.plans import reports
from hydrolens.schemas import FEED, IOT_ERRORS, METER_ASSIGNMENTS, METER_READINGS, SERVICE_CONTRACTS
from hydrolens.session import prepare

from conftest import data_dir
from test_history import at, reading, rows


def contract(cid, *meters, name="", company="", email="", tax=None, desc="Residencial"):
    return (cid, "R1", desc, name, company, email, "", tax, "", "", "", "North", None, None, list(meters))


def record(pos, meter, hour, status="Manual", file="a.json", day=1, used=7):
    body = {"CodigoMedidor": meter, "FechaHora": f"2025-05-01 {hour:02}:00", "Estado": status, "ConsumoPeriodo": used,
            "FechaInstalacion": "2024-01-01"}
    return (day, at(day, 0, 6), file, pos, json.dumps(body))


def test_bills_change_for_added_and_replaced_readings_only(spark):
    prepare(spark)
    table = lambda *r: spark.createDataFrame(list(r), METER_READINGS)
    same = [reading("M3", at(1), 4), reading("M1", at(3), None)]
    billed = table(*same, reading("M1", at(1), 5), reading("M1", at(2), 6), reading("M2", at(1), 1), reading("M1", at(1, 0, 6), 1))
    due = table(*same, reading("M1", at(1), 6), reading("M1", at(2), 5), reading("M2", at(1), 1), reading("M2", at(2), 3, charge=None),
                reading("M1", at(1, 0, 6), 99))
    owners = spark.createDataFrame([("M1", at(1), "C1", "North"), ("M3", at(1), "C3", "")], METER_ASSIGNMENTS)
    money = Decimal
    assert rows(corrections.bill_corrections(billed, due, owners, "2025-05-01")) == sorted([
        ("C1", "North", 0, 2, 11, 11, money("4.50"), money("4.50")), (None, None, 1, 0, 1, 4, money("1.50"), money("1.50")),
    ], key=repr)
    assert rows(corrections.bill_corrections(due, due, owners, "2025-05-01")) == []


def test_good_repeats_of_faulty_records_are_recovered_once(spark, tmp_path):
    feed = spark.createDataFrame([
        record(0, "M1", 0, "Fault A"), record(1, "M1", 0), record(2, "M1", 0, used=8), record(3, "M1", 0, "Fault B"),  # the third is taken
        record(4, "M1", 8, "Fault A"), record(5, "M1", 8),  # stored before
        record(6, "M2", 0, ""), record(7, "M2", 0), record(0, "M2", 0, file="b.json", day=2),  # delivered well elsewhere
        record(8, "M3", 0), record(9, "M3", 0), record(10, "M4", 0, "Fault A"), record(11, "M4", 0, "Fault A"),
    ], FEED)
    stored, errors = spark.createDataFrame([reading("M1", at(1))], METER_READINGS), spark.createDataFrame([], IOT_ERRORS)

    def run(before, root):
        classified = corrections.classify_with_reason(feed)
        N.load_deliveries(feed, 0, root, before, errors, with_figures=False)
        found = corrections.recoverable_readings(classified, N.loaded_readings(root, before))
        N.add_readings(found, 1, root, before)
        return found.select("meter_id", "ts", "status", "consumption", "file", "pos", "claimed_by"), N.loaded_readings(root, before)

    found, after = run(stored, str(tmp_path / "first"))
    assert rows(found) == [("M1", dt.datetime(2025, 5, 1), "Manual", 8, "a.json", 2, "Fault A")]
    assert [(r.meter_id, r.ts.hour, r.consumption) for r in after.orderBy("meter_id", "ts").collect()] == [
        ("M1", 0, 8), ("M1", 8, 1), ("M2", 0, 7), ("M3", 0, 7)]
    again, same = run(after, str(tmp_path / "second"))
    assert rows(again) == [] and rows(same) == rows(after)


def test_long_chains_are_one_group(spark):
    links = [(f"n{i + 1:03}", f"n{i:03}") for i in range(300) if i != 150]
    found = dict(components(spark.createDataFrame(links, "a string, b string")).collect())
    assert found == {f"n{i:03}": "n000" if i <= 150 else "n151" for i in range(301) if i not in (0, 151)}
    assert components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_customers_are_linked_by_tax_id_or_by_holder_and_email(spark):
    contracts = spark.createDataFrame([
        contract("C1", "M1", "M1", name="Ana", email="a@x", tax=7), contract("C2", "M1", "M2", name="Eva", email="e@x", tax=7),
        contract("C3", name="", company="Eva", email="e@x", tax=0), contract("C4", name="Eva", email="", tax=0),
        contract("C5", "M2", name="Eva", email="", tax=None), contract("C6", email="z@x"), contract("C7", email="z@x"),
    ], SERVICE_CONTRACTS)
    readings = spark.createDataFrame([reading("M1", at(1), 5), reading("M2", at(1), None, charge=None), reading("M9", at(1))], METER_READINGS)
    none = (0, 0, Decimal("0.00"))
    assert rows(customers.customer_accounts(contracts, readings)) == [
        ("C1", ["C1", "C2", "C3"], 2, 5, Decimal("1.50")), ("C4", ["C4"], *none), ("C5", ["C5"], 1, 0, Decimal("0.00")),
        ("C6", ["C6"], *none), ("C7", ["C7"], *none),
    ]


def test_suggestions_for_misspelled_searches(spark):
    contracts = spark.createDataFrame([
        contract("CT-1", "MD-A", name="José Núñez"), contract("CT-2", name="Jose  Nunez"), contract("CT-3", company="Agua SA"),
        contract("CT-4", name="Bo"), contract("CT-5"),
    ], SERVICE_CONTRACTS)
    searches = ["jose nunes", "ct-1", "ct-9", " md-a", "Jsé Núñz", "gua S", "x", "", "CT-1", "José Núñez", "jose", "JOSE NUNEZ", "agua  sax"]
    terms = spark.createDataFrame([(i, at(1), t) for i, t in enumerate(searches)], "search_id long, asked_at timestamp, term string")
    both = lambda i, d: [(i, "Jose  Nunez", d, 1), (i, "José Núñez", d, 1)]
    assert rows(suggestions.search_suggestions(terms, contracts)) == sorted([
        *both(0, 1), (1, "CT-1", 0, 1), (3, "MD-A", 0, 1), *both(4, 2), (5, "Agua SA", 2, 1), (6, "Bo", 2, 1), *both(11, 0), (12, "Agua SA", 1, 1),
    ], key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_categories_are_judged_as_well_as_by_the_best_cut(spark, scale):
    root = data_dir(scale)
    judged = reports.suspect_categories(spark, root).toPandas()
    assert judged.contract_id.is_unique and judged.readings.min() >= 30 and judged.score.between(0, 1).all()
    assert (judged.suspect.isna() == judged.residential.isna()).all()
    known = judged[judged.residential.notna()]
    shares = categories.usage(spark.read.parquet(f"{root}/service_contracts.parquet"), spark.read.parquet(f"{root}/meter_readings.parquet"))
    at_night = known.merge(shares.select("contract_id", "share_0").toPandas(), on="contract_id")
    same = lambda cut: (at_night.residential.astype(bool) == (at_night.share_0 >= cut)).mean()
    best = max(max(same(c), 1 - same(c)) for c in [*at_night.share_0, 2])
    assert 1 - known.suspect.astype(bool).mean() >= best - 0.05


def test_too_few_contracts_to_judge(spark):
    contracts = spark.createDataFrame([contract("C1", "M1"), contract("C2", "M1", desc=" ")], SERVICE_CONTRACTS)
    readings = spark.createDataFrame([reading("M1", at(d), 0) for d in range(1, 4)], METER_READINGS)
    few = {r.contract_id: r for r in categories.suspect_categories(contracts, readings, 3, 1).collect()}
    assert few["C1"].score == 0.5 and few["C1"].suspect is False and few["C2"].suspect is None
    assert categories.suspect_categories(contracts, readings.where(F.lit(False))).count() == 0

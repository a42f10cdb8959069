"""The nightly refresh: contracts, then readings and errors, then the daily report.

Each step leaves its tables in a folder of the run. A run that is started again
in the same folder goes on after the last finished step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hydrolens.operators import contracts as C
from hydrolens.operators import day_loads as N
from hydrolens.operators.history import zone_days
from hydrolens.schemas import SERVICE_CONTRACTS
from hydrolens.sources.day_tables import exists, recorded

REPORT = "zone string, day date, readings bigint, consumption bigint, faulty_meters bigint"


def written(spark: SparkSession, folder: str, schema, make: Callable[[], DataFrame]) -> DataFrame:
    """The table in ``folder``, made and written first unless an earlier run finished it."""
    if not exists(spark, f"{folder}/_SUCCESS"):
        make().write.mode("overwrite" if exists(spark, folder) else "errorifexists").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def refresh(contract_feed: DataFrame, contracts: DataFrame, reading_feed: DataFrame, readings: DataFrame,
            errors: DataFrame, out: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Load both feeds and rebuild the report: (contracts, readings, errors, report), as written under ``out``."""
    spark = contracts.sparkSession
    raw = "file string, pos int, raw string, reason string"
    written(spark, f"{out}/contract_quarantine", raw, lambda: C.contract_quarantine(contract_feed))
    contracts_now = written(
        spark, f"{out}/contracts", SERVICE_CONTRACTS, lambda: C.upsert_contracts(contracts, C.clean_contracts(contract_feed))
    )
    if not recorded(spark, out):
        N.load_deliveries(reading_feed, 0, out, readings, errors, with_figures=False)
    readings_now, errors_now = N.loaded_readings(out, readings), N.loaded_errors(out, errors)
    report = written(spark, f"{out}/report", REPORT, lambda: zone_days(contracts_now, readings_now, errors_now))
    return contracts_now, readings_now, errors_now, report

"""Nested snapshot exports written as JSON Lines and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, DoubleType

from hydrolens.functions.timefmt import display, snapshot_label
from hydrolens.operators import readings as R
from hydrolens.operators.ingest import owners
from hydrolens.operators.search import UNKNOWN, contract_readings, nest_readings
from hydrolens.schemas import NESTED_READINGS
from hydrolens.session import run_dir
from hydrolens.sources.tables import staged

SNAPSHOT_SCHEMA = StructType([
    StructField("contract_id", StringType()), StructField("name", StringType()),
    StructField("tax_id", LongType()), StructField("email", StringType()),
    StructField("phone", StringType()), StructField("lat", DoubleType()),
    StructField("lon", DoubleType()), StructField("district", StringType()),
    StructField("zone", StringType()), StructField("readings", NESTED_READINGS),
])

ALL_SNAPSHOTS_SCHEMA = StructType([
    StructField("contract_id", StringType()), StructField("readings", NESTED_READINGS),
    StructField("snapshot", StringType()),
])


def snapshot(contracts: DataFrame, readings: DataFrame, ts: str) -> DataFrame:
    """Every contract with a reading at ``ts``: contract fields and its
    readings in meter-list order."""
    nested = nest_readings(contract_readings(contracts, readings, ts), ["contract_id"])
    fields = ["contract_id", "name", "tax_id", "email", "phone", "lat", "lon", "district", "zone"]
    return contracts.select(*fields).join(nested, "contract_id", "inner")


def export_snapshot(contracts: DataFrame, readings: DataFrame, ts: str, out: str) -> DataFrame:
    """Write the snapshot at ``ts`` as JSON Lines under ``out`` and read it back."""
    snapshot(contracts, readings, ts).write.mode("errorifexists").json(out)
    return contracts.sparkSession.read.schema(SNAPSHOT_SCHEMA).json(out)


def raw_snapshot_rows(feed: DataFrame, contracts: DataFrame) -> DataFrame:
    """Keyed raw records, faults and duplicates included, with their owner
    and the reading fields as delivered."""
    def as_given(name):
        x = F.col(f"x_{name}")
        return F.when(x.isNull() | (x == ""), F.lit(UNKNOWN)).otherwise(x)

    def number(name):
        k = F.col(f"k_{name}")
        return F.coalesce(F.when(R.numeric_kind(k), F.col(f"n_{name}")), F.lit(0))

    rows = R.usable(feed, {
        "model": as_given("model"), "status": as_given("status"), "register": number("register"),
        "consumption": number("consumption"), "charge": F.coalesce(F.col("x_charge"), F.lit("$0.00")),
    }).select("file", "pos", "meter_id", "ts", "model", "status", "register", "consumption", "charge")
    return rows.join(owners(contracts), "meter_id", "inner")


def all_snapshots(feed: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per (snapshot label, owner): raw readings in (file, pos) order."""
    rows = raw_snapshot_rows(feed, contracts).withColumn("snapshot", snapshot_label(F.col("ts")))
    item = F.struct(
        F.struct("file", "pos").alias("_o"),
        F.struct(
            "meter_id", "model", "status", display(F.col("ts")).alias("ts"), "register", "consumption", "charge"
        ).alias("r"),
    )
    return rows.groupBy("snapshot", F.col("owner").alias("contract_id")).agg(
        F.array_sort(F.collect_list(item)).alias("_items")
    ).select("snapshot", "contract_id", F.transform("_items", lambda x: x["r"]).alias("readings"))


#: Contracts of one snapshot that are written to one file, roughly.
FILE_CONTRACTS = 50_000


def write_by_label(snaps: DataFrame, out: str, most: int = FILE_CONTRACTS) -> None:
    """Write one JSON folder per snapshot label.

    A label goes to one task and so to one file, unless it has more than
    ``most`` contracts: it is then shared out over as many more files. There are
    thousands of small labels, so the number of files, not that of rows, decides
    how long this takes.
    """
    large = snaps.groupBy("snapshot").count().where(F.col("count") > most)
    rows = snaps.join(F.broadcast(large), "snapshot", "left")
    part = F.coalesce(F.pmod(F.xxhash64("contract_id"), F.ceil(F.col("count") / most)), F.lit(0))
    tasks = int(snaps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.drop("count").repartition(tasks, "snapshot", part).write.mode("errorifexists").partitionBy("snapshot").json(out)


def export_all_snapshots(feed: DataFrame, contracts: DataFrame, out: str) -> DataFrame:
    """Write one JSON folder per snapshot label under ``out`` and read them back."""
    spark: SparkSession = contracts.sparkSession
    write_by_label(staged(all_snapshots(feed, contracts), run_dir(spark, "nested-snapshots")), out)
    back = spark.read.schema(ALL_SNAPSHOTS_SCHEMA).json(out)
    return back.select("snapshot", "contract_id", "readings")

"""Stored tables that loads change by whole days.

A load writes the days it changes to folders of its own and then records them.
A day's rows are those that the newest record names, or the stored table's own
if there is none, so no load ever rewrites or copies another day. The record is
written last: a load that was cut short leaves nothing that is read, and of two
finished attempts at one load only one counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: name: the table; day: null for a part that belongs to no day; folder: its rows.
RECORD = "name string, day date, folder string"
LOADS = "loads"


def exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def record(spark: SparkSession, root: str, load: int, attempt: str, parts: list[tuple[str, dt.date | None, str]]) -> None:
    """Make a load's parts (name, day, folder) count from now on."""
    rows = spark.createDataFrame(parts, RECORD).coalesce(1)
    rows.write.mode("errorifexists").parquet(f"{root}/{LOADS}/load={load}/attempt={attempt}")


def recorded(spark: SparkSession, root: str, before: int | None = None) -> dict[str, dict]:
    """For each name, the folder of each day, and for parts without a day those of
    each load. Only loads numbered under ``before`` count, if it is given.

    There is one entry per table and calendar day, so the driver can hold them.
    """
    if not exists(spark, f"{root}/{LOADS}"):
        return {}
    rows = spark.read.schema(f"{RECORD}, load int, attempt string").parquet(f"{root}/{LOADS}")
    if before is not None:
        rows = rows.where(F.col("load") < before)
    one = rows.groupBy("load").agg(F.min("attempt").alias("attempt"))
    # A letter before the number keeps loads without a day apart from days.
    key = F.coalesce(F.col("day").cast("string"), F.concat(F.lit("load "), F.col("load").cast("string")))
    newest = rows.join(one, ["load", "attempt"], "left_semi").groupBy("name", key.alias("key")).agg(F.max_by("folder", "load").alias("folder"))
    found: dict[str, dict] = {}
    for r in newest.collect():
        found.setdefault(r.name, {})[r.key] = r.folder
    return found


def days_of(df: DataFrame) -> list[dt.date]:
    """The calendar days on which ``df`` has rows."""
    return sorted(r.day for r in df.select(F.to_date("ts").alias("day")).distinct().where("day IS NOT NULL").collect())


def on_days(df: DataFrame, days: list[dt.date]) -> DataFrame:
    """Rows of some days; their first and last moment reach the scan."""
    if not days:
        return df.where("false")
    start, end = min(days), max(days) + dt.timedelta(days=1)
    between = (F.col("ts") >= F.lit(f"{start} 00:00:00").cast("timestamp")) & (F.col("ts") < F.lit(f"{end} 00:00:00").cast("timestamp"))
    return df.where(between & F.to_date("ts").isin(days))


def write_days(df: DataFrame, folder: str) -> None:
    """Write rows by day. A day goes to one task, unless adaptive execution
    splits it for its size, and is sorted by time, so that reads of one time
    skip most of it."""
    df.withColumn("day", F.to_date("ts")).hint("rebalance", "day").sortWithinPartitions("ts").write.mode(
        "errorifexists").partitionBy("day").parquet(folder)


def current(stored: DataFrame, changed: dict[str, str], schema: StructType, days: list[dt.date] | None = None) -> DataFrame:
    """The table after the loads whose ``changed`` days are given; of ``days`` only, if given."""
    spark = stored.sparkSession
    if days is not None:
        changed = {d: f for d, f in changed.items() if dt.date.fromisoformat(d) in set(days)}
        stored = on_days(stored, [d for d in days if str(d) not in changed])
    elif changed:
        stored = stored.where(~F.coalesce(F.to_date("ts").isin([dt.date.fromisoformat(d) for d in changed]), F.lit(False)))
    if not changed:
        return stored
    return stored.unionByName(spark.read.schema(schema).parquet(*[f"{f}/day={d}" for d, f in sorted(changed.items())]))

"""Loads of reading deliveries into tables that change by whole days.

Each load validates its deliveries, merges them into the readings and errors of
the days they touch, and works out the dashboard figures of those days anew.
Figures therefore never count a replaced reading, and nothing has to be taken
back. Rows keep their write stamp, so a delivery that comes in late can't
replace what a newer one said.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from hydrolens.operators import ingest as I
from hydrolens.operators import readings as R
from hydrolens.operators.dashboard import consumption
from hydrolens.schemas import IOT_ERRORS, METER_READINGS, READING_COLUMNS
from hydrolens.sources import day_tables as T
from hydrolens.sources.tables import staged

READINGS, ERRORS, FIGURES, QUARANTINE, SUMMARY = "readings", "errors", "figures", "quarantine", "summary"

STAMPED = StructType([
    *METER_READINGS.fields, StructField("arrived_at", TimestampType()), StructField("batch_id", LongType()),
    StructField("file", StringType()), StructField("pos", IntegerType()),
])
FIGURE_SCHEMA = "ts timestamp, total bigint, meters bigint, average decimal(12,2), meters_with_errors bigint"
ERROR_COLUMNS = IOT_ERRORS.names


def stamped(readings: DataFrame) -> DataFrame:
    """Stored readings with an empty write stamp, which loses to any other."""
    blank = [F.lit(None).cast(STAMPED[c].dataType).alias(c) for c in I.STAMP]
    return readings.select(*READING_COLUMNS, *blank)


def merge_stamped(readings: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per (meter_id, ts), the one of the greatest write stamp."""
    both = readings.unionByName(delivered.select(*STAMPED.names))
    rest = [c for c in STAMPED.names if c not in [*R.KEY, *I.STAMP]]
    newest = F.max(F.struct(*I.STAMP, *rest)).alias("row")  # the stamp leads, so it decides
    return both.groupBy(*R.KEY).agg(newest).select(*R.KEY, *[f"row.{c}" for c in STAMPED.names if c not in R.KEY])


def figures(readings: DataFrame, errors: DataFrame) -> DataFrame:
    """Dashboard figures of every time that has a reading or an error.

    Readings have one row per meter and time, so they are summed as they are.
    Errors are first brought to one row per meter and time.
    """
    read = readings.groupBy("ts").agg(F.sum(consumption()).alias("total"), F.count("*").alias("meters"))
    failed = errors.groupBy("ts", "meter_id").agg(F.lit(1).alias("one")).groupBy("ts").agg(F.count("*").alias("meters_with_errors"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    mean = F.when(F.col("meters") > 0, (F.col("total").cast("decimal(20,0)") / F.col("meters").cast("decimal(18,0)")))
    return read.join(failed, "ts", "full_outer").select(
        "ts", zero("total").alias("total"), zero("meters").alias("meters"),
        F.coalesce(F.round(mean, 2), F.lit(0)).cast("decimal(12,2)").alias("average"),
        zero("meters_with_errors").alias("meters_with_errors"),
    )


def load_deliveries(feed: DataFrame, load: int, root: str, stored: DataFrame, stored_errors: DataFrame,
                    with_figures: bool = True, classified: DataFrame | None = None) -> None:
    """Validate ``feed`` and merge it into the tables under ``root``, as load number ``load``.

    Doing a load again, or again after it was cut short, gives the same tables.
    ``stored`` and ``stored_errors`` are the tables as they were before any load.
    A feed that was classified and written before is given as ``classified`` too.
    """
    spark = feed.sparkSession
    attempt = "a" + uuid.uuid4().hex  # a letter first, so that it is read back as text
    folder = lambda name: f"{root}/{name}/load={load}-{attempt}"
    before = T.recorded(spark, root, load)
    was = lambda name: before.get(name, {})
    if classified is None:
        classified = staged(R.classify(feed), folder("classified"))
    valid, failed = R.valid_rows(classified), R.error_rows(classified)

    read_days = T.days_of(valid)
    readings = T.current(stamped(stored), was(READINGS), STAMPED, read_days)
    T.write_days(merge_stamped(readings, valid), folder(READINGS))
    failed_days = T.days_of(failed)
    errors = T.current(stored_errors.select(*ERROR_COLUMNS), was(ERRORS), IOT_ERRORS, failed_days)
    T.write_days(errors.unionByName(failed).distinct(), folder(ERRORS))
    I.write_table(R.quarantine_rows(classified), folder(QUARANTINE))
    I.write_table(I.ingest_summary(classified), folder(SUMMARY))
    parts = [(READINGS, d, folder(READINGS)) for d in read_days] + [(ERRORS, d, folder(ERRORS)) for d in failed_days]
    if with_figures:
        now = {name: was(name) | {str(d): f for n, d, f in parts if n == name} for name in (READINGS, ERRORS)}
        days = sorted({*read_days, *failed_days})
        T.write_days(figures(
            T.current(stamped(stored), now[READINGS], STAMPED, days),
            T.current(stored_errors.select(*ERROR_COLUMNS), now[ERRORS], IOT_ERRORS, days),
        ), folder(FIGURES))
        parts += [(FIGURES, d, folder(FIGURES)) for d in days]
    T.record(spark, root, load, attempt, [*parts, (QUARANTINE, None, folder(QUARANTINE)), (SUMMARY, None, folder(SUMMARY))])


def add_readings(rows: DataFrame, load: int, root: str, stored: DataFrame) -> None:
    """Merge readings with their write stamp into the table under ``root``, as load number ``load``."""
    spark = rows.sparkSession
    attempt = "a" + uuid.uuid4().hex
    folder = f"{root}/{READINGS}/load={load}-{attempt}"
    days = T.days_of(rows)
    before = T.current(stamped(stored), T.recorded(spark, root, load).get(READINGS, {}), STAMPED, days)
    T.write_days(merge_stamped(before, rows), folder)
    T.record(spark, root, load, attempt, [(READINGS, d, folder) for d in days])


def loaded_readings(root: str, stored: DataFrame) -> DataFrame:
    """The readings table after all loads under ``root``."""
    changed = T.recorded(stored.sparkSession, root).get(READINGS, {})
    return T.current(stored.select(*READING_COLUMNS), changed, METER_READINGS)


def loaded_errors(root: str, stored_errors: DataFrame) -> DataFrame:
    """The error set after all loads under ``root``."""
    changed = T.recorded(stored_errors.sparkSession, root).get(ERRORS, {})
    return T.current(stored_errors.select(*ERROR_COLUMNS), changed, IOT_ERRORS)


def loaded_quarantine(spark, root: str) -> DataFrame:
    """Records that no load could key, of all loads."""
    folders = T.recorded(spark, root).get(QUARANTINE, {})
    schema = "file string, pos int, raw string, reason string"
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def write_first_figures(root: str, stored: DataFrame, stored_errors: DataFrame) -> None:
    """Figures of the stored tables, before the first load. Does nothing if they are there."""
    spark = stored.sparkSession
    if FIGURES not in T.recorded(spark, root, 0):
        attempt = "a" + uuid.uuid4().hex
        folder = f"{root}/{FIGURES}/load=-1-{attempt}"
        T.write_days(figures(stored, stored_errors), folder)
        days = T.days_of(spark.read.schema(FIGURE_SCHEMA).parquet(folder))
        T.record(spark, root, -1, attempt, [(FIGURES, d, folder) for d in days] or [(FIGURES, None, folder)])


def live_figures(spark, root: str) -> DataFrame:
    """The dashboard figures as last written, one row per time."""
    days = {d: f for d, f in T.recorded(spark, root).get(FIGURES, {}).items() if not d.startswith("load")}
    return T.current(spark.createDataFrame([], FIGURE_SCHEMA), days, FIGURE_SCHEMA)

"""Loading the reading feed into the stored tables.

The stored tables are plain Parquet, so a load never edits in place: the merged
result is written to a new folder, partitioned by reading day, and read back.
Merges are aggregates keyed by (meter_id, ts) whose winner is the greatest
write stamp, so replaying the same feed gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from hydrolens.operators import readings as R
from hydrolens.operators.contracts import bridge
from hydrolens.operators.lookup_tables import bounded_broadcast
from hydrolens.schemas import METER_READINGS, READING_COLUMNS
from hydrolens.session import run_dir
from hydrolens.sources.tables import staged

# Write stamp order: stored rows lose to any feed row; feed rows compare by
# arrival, batch, file and position.
STAMP = ["arrived_at", "batch_id", "file", "pos"]

# Most distinct reading days one load may deliver before the day set is
# joined by shuffle instead of broadcast (about 270 years of days).
DAY_ROWS = 100_000


def merge_readings(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Readings after a load: one row per (meter_id, ts), the latest write wins.

    ``loaded`` holds typed valid feed rows with their stamp. The stored table
    has one row per (meter_id, ts), so a stored row can only be replaced on a
    day that the feed delivers. Stored rows of other days pass through a
    broadcast anti-join on the (calendar-bounded) set of delivered days and
    are never shuffled; only delivered days go through the merge.

    The winner per key is a ``max_by`` aggregate over a priority struct,
    which Spark combines map-side, so a key delivered many times is reduced
    before the shuffle.
    """
    feed = loaded.select(
        *READING_COLUMNS, F.struct(F.lit(1).alias("p"), *[F.col(c) for c in STAMP]).alias("_w")
    )
    days = bounded_broadcast(feed.select(F.to_date("ts").alias("_day")).distinct(), DAY_ROWS)
    by_day = stored.select(*READING_COLUMNS).withColumn("_day", F.to_date("ts"))
    untouched = by_day.join(days, "_day", "left_anti").select(*READING_COLUMNS)
    touched = by_day.join(days, "_day", "left_semi").select(
        *READING_COLUMNS,
        F.struct(
            F.lit(0).alias("p"), F.lit(None).cast("timestamp").alias("arrived_at"),
            F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("string").alias("file"),
            F.lit(None).cast("int").alias("pos"),
        ).alias("_w"),
    )
    payload = [c for c in READING_COLUMNS if c not in ("meter_id", "ts")]
    merged = feed.unionByName(touched).groupBy("meter_id", "ts").agg(
        F.max_by(F.struct(*payload), "_w").alias("r")
    ).select("meter_id", "ts", *[F.col(f"r.{c}").alias(c) for c in payload])
    return untouched.unionByName(merged)


def union_errors(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The error set: (meter_id, ts, error_type) compared exactly, no repeats.

    The stored set holds no row twice, so it is kept as it is and only the
    new errors not already stored are appended. New errors are de-duplicated
    (map-side combined) and compared only with stored errors of the days they
    fall on; stored errors of other days are never shuffled.
    """
    cols = ["meter_id", "ts", "error_type"]
    fresh = new.select(*cols).distinct()
    days = bounded_broadcast(fresh.select(F.to_date("ts").alias("_day")).distinct(), DAY_ROWS)
    on_days = stored.select(*cols).withColumn("_day", F.to_date("ts")).join(days, "_day", "left_semi").drop("_day")
    added = fresh.join(on_days, cols, "left_anti")
    return stored.select(*cols).unionByName(added)


def load_errors(feed: DataFrame, stored_errors: DataFrame) -> DataFrame:
    """Every error outcome of the feed united with the stored errors."""
    classified = R.classify(feed).select("meter_id", "ts", "outcome")
    return union_errors(stored_errors, staged(R.error_rows(classified), run_dir(feed.sparkSession, "new-errors")))


def ingest_summary(classified: DataFrame) -> DataFrame:
    """Files, records, valid rows, errors (before repeats collapse) and
    quarantined records per file, plus a total row with ``file`` NULL.

    The feed is aggregated per file once; a rollup over those per-file rows
    (one per file) adds the total, so the classified feed is read by one
    branch only.
    """
    counts = ("records", "valid", "errors", "quarantined", "unreadable")
    per_file = classified.groupBy("file").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("outcome") == R.VALID).alias("valid"),
        F.count_if(R.is_error(F.col("outcome"))).alias("errors"),
        F.count_if(F.col("outcome") == R.QUARANTINE).alias("quarantined"),
        F.max(F.coalesce(F.col("reason") == R.UNREADABLE_FILE, F.lit(False)).cast("bigint")).alias("unreadable"),
    )
    return per_file.rollup("file").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts]).select("file", *counts)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_readings(readings: DataFrame, path: str) -> None:
    """Write readings partitioned by reading day.

    A rebalance on the day column hashes each day to one task, so a day is
    written as few files; adaptive execution then splits a day larger than
    the advisory partition size over several tasks and packs small days
    together, so a busy day never lands whole in one task. Each file is
    sorted by time and meter so a slice at one time reads few row groups.
    """
    with_day = readings.withColumn("day", F.to_date("ts"))
    balanced = with_day.hint("rebalance", "day").sortWithinPartitions("ts", "meter_id")
    write_table(balanced, path, ["day"])


def read_readings(spark, path: str) -> DataFrame:
    """Read a readings folder written by ``write_readings``; the day
    partition column is dropped, so reads of one day prune the others."""
    schema = StructType([*METER_READINGS.fields, StructField("day", DateType())])
    return spark.read.schema(schema).parquet(path).select(*READING_COLUMNS)


def batch_order(df: DataFrame):
    return F.struct("arrived_at", "batch_id")


def stored_keys_on_days(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored (meter_id, ts) on the reading days present in ``keys``; the
    stored table holds one row per key, so these are distinct.

    Only a stored key on a delivered day can collide with a delivered key, so
    the stored table is cut down by a broadcast semi-join on the
    calendar-bounded day set before its keys are shuffled.
    """
    days = bounded_broadcast(keys.select(F.to_date("ts").alias("_day")).distinct(), DAY_ROWS)
    return (
        stored.select("meter_id", "ts").withColumn("_day", F.to_date("ts"))
        .join(days, "_day", "left_semi").select("meter_id", "ts")
    )


def load_new_outcomes(classified: DataFrame, stored: DataFrame) -> DataFrame:
    """Outcomes of the re-runnable loader that never replaces a stored row.

    ``classified`` is the feed after ``readings.classify``. Batches count in
    (arrived_at, batch_id) order. A keyed record whose (meter_id, ts) is
    already stored, or was stored as valid by an earlier batch, is
    'DUPLICADO' ahead of its status. The first batch in which a key is valid
    stores it, even from several files of that batch.
    """
    c = classified
    keyed = c.filter(F.col("outcome") != R.QUARANTINE)
    first_valid = keyed.filter(F.col("outcome") == R.VALID).groupBy("meter_id", "ts").agg(
        F.min(batch_order(keyed)).alias("_first_batch")
    )
    seen = stored_keys_on_days(stored, keyed).withColumn("_stored", F.lit(True))
    tagged = keyed.join(first_valid, ["meter_id", "ts"], "left").join(seen, ["meter_id", "ts"], "left")
    rejected = F.coalesce(F.col("_stored"), F.lit(False)) | F.coalesce(
        batch_order(tagged) > F.col("_first_batch"), F.lit(False)
    )
    keyed = tagged.withColumn("outcome", F.when(rejected, F.lit(R.DUPLICATE)).otherwise(F.col("outcome"))).drop(
        "_first_batch", "_stored"
    )
    return keyed.unionByName(c.filter(F.col("outcome") == R.QUARANTINE))


NEW_OUTCOME_COLUMNS = ["batch_id", "file", "pos", "meter_id", "ts", "outcome"]


def append_readings(stored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The stored readings, unchanged, and one reading for each new key.

    Several files of the batch that first delivers a key may hold it; the
    record with the greatest (file, pos) is stored.
    """
    payload = [c for c in READING_COLUMNS if c not in R.KEY]
    new = R.valid_rows(outcomes).groupBy(*R.KEY).agg(F.max_by(F.struct(*payload), F.struct("file", "pos")).alias("r"))
    return stored.select(*READING_COLUMNS).unionByName(new.select(*R.KEY, "r.*"))


def load_new_readings(
    feed: DataFrame, stored: DataFrame, stored_errors: DataFrame, out: str
) -> tuple[DataFrame, dict[str, str]]:
    """Run the re-runnable loader and return the outcome of every feed row.

    Writes under ``out`` the readings and the errors after the load, stored
    rows included, the quarantined records, and the outcomes. Loading the same
    feed again on top of them adds no reading.
    """
    paths = {k: f"{out}/{k}" for k in ("readings", "errors", "quarantine", "outcomes")}
    outcomes = staged(load_new_outcomes(staged(R.classify(feed), f"{out}/classified"), stored), paths["outcomes"])
    write_readings(append_readings(stored, outcomes), paths["readings"])
    write_table(union_errors(stored_errors, R.error_rows(outcomes)), paths["errors"])
    write_table(R.quarantine_rows(outcomes), paths["quarantine"])
    return outcomes.select(*NEW_OUTCOME_COLUMNS), paths


def late_readings(feed: DataFrame, hours: int = 48) -> DataFrame:
    """Per delivery batch, records that arrived more than ``hours`` after they
    were taken, and the greatest lateness in whole hours."""
    keyed = R.usable(feed).select("batch_id", "arrived_at", "ts")
    secs = F.unix_micros("arrived_at") - F.unix_micros("ts")
    late = keyed.withColumn("lag_us", secs).filter(F.col("lag_us") > F.lit(hours * 3600 * 1_000_000))
    return late.groupBy("batch_id").agg(
        F.count("*").alias("late"), F.floor(F.max("lag_us") / F.lit(3600 * 1_000_000)).cast("bigint").alias("max_hours")
    )


# Rank accuracy of the delay quantiles: a returned quantile lies within
# 1/DELAY_ACCURACY of the requested rank.
DELAY_ACCURACY = 10_000


def delivery_delay_profile(feed: DataFrame, accuracy: int = DELAY_ACCURACY) -> DataFrame:
    """Per delivery batch, how long after their reading time keyed records
    arrived, in hours: count, minimum, median, 95th percentile and maximum.

    The quantiles are ``percentile_approx`` sketches, merged map-side, so a
    batch holding a large share of the feed is never sorted in one task;
    each lies within ``1/accuracy`` of its rank. Minimum and maximum are exact.
    """
    keyed = R.usable(feed).select("batch_id", "arrived_at", "ts")
    hours = (F.unix_micros("arrived_at") - F.unix_micros("ts")) / F.lit(3600 * 1_000_000)
    q = F.percentile_approx(hours, [0.5, 0.95], accuracy)
    return keyed.withColumn("h", hours).groupBy("batch_id").agg(
        F.count("*").alias("records"), F.min("h").alias("min_hours"), q.alias("_q"), F.max("h").alias("max_hours")
    ).select(
        "batch_id", "records", "min_hours", F.col("_q")[0].alias("median_hours"),
        F.col("_q")[1].alias("p95_hours"), "max_hours",
    )


UNKNOWN_MODEL = "DESCONOCIDO"


def error_rate_by_model(feed: DataFrame) -> DataFrame:
    """Share of keyed records with an error outcome, per delivered model."""
    k = F.col("k_model")
    model = F.when((k == "STRING") & (F.col("x_model") != ""), F.col("x_model")).otherwise(F.lit(UNKNOWN_MODEL))
    c = R.classify(feed, extra={"model_label": model}).filter(F.col("outcome") != R.QUARANTINE)
    return c.groupBy(F.col("model_label").alias("model")).agg(
        F.count("*").alias("records"), F.count_if(R.is_error(F.col("outcome"))).alias("errors")
    ).withColumn("rate", F.col("errors") / F.col("records"))


def owners(contracts: DataFrame) -> DataFrame:
    """Each listed meter's owner: the smallest contract id listing it."""
    return bridge(contracts).groupBy("meter_id").agg(F.min("contract_id").alias("owner"))


def assign_owner(feed: DataFrame, contracts: DataFrame) -> DataFrame:
    """Keyed feed records with the first contract, in contract order, listing
    their meter; records of unlisted meters are dropped."""
    keyed = R.usable(feed).select("file", "pos", "meter_id")
    return keyed.join(owners(contracts), "meter_id", "inner").select("file", "pos", "meter_id", "owner")


def approx_duplicate_filter(feed: DataFrame) -> DataFrame:
    """Per-file duplicate flags of the keyed feed records; see ``approx_flags``."""
    return approx_flags(R.keyed_records(feed))


def approx_flags(keyed: DataFrame) -> DataFrame:
    """``flagged``: an earlier position of the file has the same key fingerprint.

    ``keyed`` holds (file, pos, meter_id, ts) rows. A key is remembered as one
    64-bit hash. Every true repeat is flagged; a first occurrence is flagged
    only if its hash equals another key's, which among a million keys of a file
    happens with a chance of about one in 40 million.
    """
    hashed = keyed.withColumn("_key", F.xxhash64("meter_id", "ts"))
    return R.flag_earlier(hashed, ["file", "_key"], ["pos"], "flagged").select("file", "pos", "meter_id", "ts", "flagged")

"""Dashboard figures at one reading time and over the whole history.

"At T" always means timestamp equality, never an hour bucket. Readings reach
contracts through the ordered meter lists (the bridge); a meter listed by two
contracts, or twice by one, counts each time, and unlisted meters drop out.
Aggregates are combined map-side before their shuffle; the bridge join is
left to the planner, which broadcasts whichever side is small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.functions.text import blank_to, category_label
from hydrolens.functions.timefmt import at
from hydrolens.operators.contracts import bridge

UNKNOWN_MODEL = "DESCONOCIDO"
OTHER_CATEGORY = "Otros"


def slice_at(readings: DataFrame, ts: str) -> DataFrame:
    """Rows taken at exactly ``ts``; a malformed time raises instead of
    matching nothing."""
    return readings.filter(F.col("ts") == at(ts))


def consumption(c="consumption"):
    """Consumption with NULL read as 0, as BIGINT for sums."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def total_consumption(readings: DataFrame, ts: str) -> DataFrame:
    return slice_at(readings, ts).agg(F.coalesce(F.sum(consumption()), F.lit(0)).cast("bigint").alias("total"))


def meters_reporting(readings: DataFrame, ts: str) -> DataFrame:
    return slice_at(readings, ts).agg(F.count_distinct("meter_id").cast("bigint").alias("meters"))


def meters_with_errors(errors: DataFrame, ts: str) -> DataFrame:
    return slice_at(errors, ts).agg(F.count_distinct("meter_id").cast("bigint").alias("meters"))


def average_consumption(readings: DataFrame, ts: str) -> DataFrame:
    """Mean per reading, NULL consumption counted as 0, rounded half up to
    two places; 0 when nothing is at ``ts``."""
    avg = F.round(F.avg(F.coalesce(F.col("consumption"), F.lit(0)).cast("double")), 2)
    return slice_at(readings, ts).agg(F.coalesce(avg, F.lit(0.0)).alias("average"))


def joined_at(contracts: DataFrame, readings: DataFrame, ts: str, *contract_cols: str) -> DataFrame:
    """Bridge rows (with ``contract_cols``) joined to the readings at ``ts``."""
    return bridge(contracts, *contract_cols).join(slice_at(readings, ts), "meter_id", "inner")


def consumption_by_zone(contracts: DataFrame, readings: DataFrame, ts: str) -> DataFrame:
    """Sum per stored zone value ('' included); zones without a joined reading are absent."""
    return joined_at(contracts, readings, ts, "zone").groupBy("zone").agg(F.sum(consumption()).alias("total"))


def consumption_by_category(contracts: DataFrame, readings: DataFrame, ts: str) -> DataFrame:
    """Sum per normalised category description; null or empty is 'Otros'."""
    labelled = contracts.withColumn("label", category_label(F.col("category_desc"), OTHER_CATEGORY))
    return joined_at(labelled, readings, ts, "label").groupBy("label").agg(F.sum(consumption()).alias("total"))


def faulty_meters(contracts: DataFrame, errors: DataFrame, ts: str) -> DataFrame:
    """Listed (contract, meter) pairs whose meter has any error at ``ts``."""
    faulty = slice_at(errors, ts).select("meter_id").distinct()
    return (
        bridge(contracts, "zone").join(faulty, "meter_id", "left_semi")
        .select("contract_id", "meter_id", "zone").distinct()
    )


def errors_by_zone(contracts: DataFrame, errors: DataFrame, ts: str) -> DataFrame:
    """Faulty listed (contract, meter) pairs counted per contract zone."""
    return faulty_meters(contracts, errors, ts).groupBy("zone").agg(F.count("*").alias("faulty_meters"))


def model_usage(readings: DataFrame, ts: str) -> DataFrame:
    """Readings per model at ``ts``; null or '' is 'DESCONOCIDO'."""
    return (
        slice_at(readings, ts).groupBy(blank_to(F.col("model"), UNKNOWN_MODEL).alias("label"))
        .agg(F.count("*").alias("readings"))
    )


def top_errors(errors: DataFrame, ts: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-empty error types at ``ts``, ties by name."""
    return (
        slice_at(errors, ts).filter(F.col("error_type") != "")
        .groupBy("error_type").agg(F.count("*").alias("errors"))
        .orderBy(F.desc("errors"), F.asc("error_type")).limit(k)
    )


def daily_consumption(readings: DataFrame) -> DataFrame:
    """Sum per UTC date over all history; days without readings are absent."""
    return readings.groupBy(F.to_date("ts").alias("day")).agg(F.sum(consumption()).alias("total"))


def recent_daily_consumption(readings: DataFrame, n: int = 15) -> DataFrame:
    """The latest ``n`` dates that have readings, oldest first; no gap filling."""
    latest = daily_consumption(readings).orderBy(F.desc("day")).limit(n)
    return latest.orderBy("day")


def distinct_categories(contracts: DataFrame) -> DataFrame:
    """Sorted distinct normalised descriptions; null or empty is ''."""
    return contracts.select(category_label(F.col("category_desc"), "").alias("label")).distinct().orderBy("label")


def dashboard_summary(readings: DataFrame, errors: DataFrame, start: str, end: str,
                      step_hours: int = 8) -> DataFrame:
    """Total, meters, meters with errors and average per requested slot.

    Slots run from ``start`` to ``end`` inclusive every ``step_hours``. Each
    table is grouped once by ``ts`` (only the slots' rows are kept, so the
    filter reaches the scan as a range), then left-joined to the slots and
    zero-filled.
    """
    spark = readings.sparkSession
    slots = spark.range(1).select(
        F.explode(F.sequence(at(start), at(end), F.expr(f"INTERVAL {int(step_hours)} HOURS"))).alias("ts")
    )
    lo, hi = at(start), at(end)
    r = (
        readings.filter(F.col("ts").between(lo, hi)).join(slots, "ts", "left_semi")
        .groupBy("ts").agg(
            F.sum(consumption()).alias("total"),
            F.count_distinct("meter_id").alias("meters"),
            F.round(F.avg(consumption().cast("double")), 2).alias("average"),
        )
    )
    e = (
        errors.filter(F.col("ts").between(lo, hi)).join(slots, "ts", "left_semi")
        .groupBy("ts").agg(F.count_distinct("meter_id").alias("meters_with_errors"))
    )
    out = slots.join(r, "ts", "left").join(e, "ts", "left")
    return out.select(
        "ts",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("meters", F.lit(0)).cast("bigint").alias("meters"),
        F.coalesce("meters_with_errors", F.lit(0)).cast("bigint").alias("meters_with_errors"),
        F.coalesce("average", F.lit(0.0)).alias("average"),
    )

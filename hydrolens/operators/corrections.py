"""What late, replaced and wrongly rejected readings change after the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.operators import readings as R
from hydrolens.operators.dashboard import consumption
from hydrolens.operators.history import with_owner
from hydrolens.operators.ingest import STAMP
from hydrolens.schemas import READING_COLUMNS
from hydrolens.session import run_dir
from hydrolens.sources.day_tables import days_of, on_days
from hydrolens.sources.tables import staged

#: Extra column for ``classify``: the outcome of a record if it weren't a repeat.
ALONE = "outcome_alone"


def bill_corrections(billed: DataFrame, due: DataFrame, assignments: DataFrame, month: str) -> DataFrame:
    """Bills of a closed month that later loads changed, per contract and zone.

    ``billed`` and ``due`` are the readings tables when the bills were written
    and now; ``month`` is its first day. A reading counts for the owner of its
    meter at its time. Bills on which no reading was added or changed are left
    out; those whose differences cancel out are not.
    """
    first = F.lit(month).cast("date")
    within = (F.col("ts") >= first.cast("timestamp")) & (F.col("ts") < F.add_months(first, 1).cast("timestamp"))
    charge = F.coalesce("charge_usd", F.lit(0).cast("decimal(12,2)"))
    side = lambda df, name: df.where(within).select("meter_id", "ts", F.lit(name).alias("side"), consumption().alias("used"), charge.alias("charge"))
    of = lambda name, c: F.sum(F.when(F.col("side") == name, F.col(c)))
    both = side(billed, "billed").unionByName(side(due, "due")).groupBy("meter_id", "ts").agg(
        of("billed", "used").alias("used_billed"), of("due", "used").alias("used_due"),
        of("billed", "charge").alias("charge_billed"), of("due", "charge").alias("charge_due"),
    )
    known, now = F.col("used_billed").isNotNull(), F.col("used_due").isNotNull()
    differs = (F.col("used_billed") != F.col("used_due")) | (F.col("charge_billed") != F.col("charge_due"))
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    return with_owner(both, assignments).groupBy("contract_id", "zone").agg(
        F.count_if(~known).alias("added"), F.count_if(known & now & differs).alias("changed"),
        total("used_billed", "bigint").alias("consumption_billed"), total("used_due", "bigint").alias("consumption_due"),
        total("charge_billed", "decimal(22,2)").alias("charges_billed"), total("charge_due", "decimal(22,2)").alias("charges_due"),
    ).where("added + changed > 0")


def classify_with_reason(feed: DataFrame) -> DataFrame:
    """``classify`` with the outcome that each record would have if it weren't a repeat."""
    return R.classify(feed, {ALONE: R.status_outcome()})


def recoverable_readings(classified: DataFrame, loaded: DataFrame) -> DataFrame:
    """Good readings that were rejected as repeats of a faulty record, with their write stamp.

    ``classified`` comes from ``classify_with_reason``, ``loaded`` is the
    readings table after the load. There is one row per meter and time that has
    no reading; the record delivered last is taken. ``claimed_by`` is what was
    wrong with the record that came first in its file. Only repeats of a faulty
    record are looked up in the readings, and only on their days.
    """
    spark, place = classified.sparkSession, ["file", *R.KEY]
    faulty = classified.where(R.is_error(F.col("outcome")) & (F.col("outcome") != R.DUPLICATE)).groupBy(*place).agg(
        F.min_by("outcome", "pos").alias("claimed_by")
    )
    faulty = staged(faulty, run_dir(spark, "faulty-records"))
    good = classified.where((F.col("outcome") == R.DUPLICATE) & (F.col(ALONE) == R.VALID)).join(faulty, place)
    rest = [c for c in READING_COLUMNS if c not in R.KEY]
    last = good.withColumn("status", R.strip(F.col("status"))).groupBy(*R.KEY).agg(
        F.max_by(F.struct(*rest, *STAMP, "claimed_by"), F.struct(*STAMP)).alias("row")
    ).select(*R.KEY, "row.*")
    last = staged(last, run_dir(spark, "last-repeats"))
    return last.join(on_days(loaded, days_of(last)).select(*R.KEY), R.KEY, "left_anti")

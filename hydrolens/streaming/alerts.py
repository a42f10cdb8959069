"""Alerts when a meter starts to fail and when it recovers.

Deliveries are announced once they are complete, by a file that names them, and
the stream takes the announcements. A delivery is thus never judged by a part of
it. Every micro-batch leaves its alerts and the state of all meters after it, and
records both at the end: one that is repeated after a stop replaces itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hydrolens.operators import readings as R
from hydrolens.operators.contracts import bridge
from hydrolens.operators.ingest import STAMP
from hydrolens.schemas import FEED
from hydrolens.sources import day_tables as T
from hydrolens.sources.tables import staged
from hydrolens.streaming.incremental import files_per_load

ANNOUNCED = "arrived_at timestamp, batch_id long"
RECORD = "struct<ts: timestamp, arrived_at: timestamp, batch_id: bigint, file: string, pos: int, outcome: string>"
STATE = f"meter_id string, decided {RECORD}"
ALERTS = ("arrived_at timestamp, batch_id long, meter_id string, contract_id string, state string, ts timestamp, "
          "outcome string, phone string, email string")


def alert_holders(feed: DataFrame, load: int, out: str, contracts: DataFrame) -> None:
    """Write the alerts of the deliveries in ``feed``, all of them whole, as load number ``load``.

    A meter's newest record decides whether it fails; records that can't be
    keyed and repeats don't count. Each delivery is first brought to one record
    per meter, so a busy meter has no more rows than there are deliveries.
    """
    spark, attempt = feed.sparkSession, "a" + uuid.uuid4().hex
    earlier = T.recorded(spark, out, load).get("state", {})
    newest = max(earlier, key=lambda k: int(k.split()[1]), default=None)
    before = spark.read.schema(STATE).parquet(earlier[newest]) if newest else spark.createDataFrame([], STATE)

    counted = R.classify(feed).where(~F.col("outcome").isin(R.QUARANTINE, R.DUPLICATE))
    record = F.struct("ts", *STAMP, "outcome").cast(RECORD)
    delivered = counted.groupBy("meter_id", "arrived_at", "batch_id").agg(F.max(record).alias("newest"))
    known = before.select("meter_id", F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("long").alias("batch_id"),
                          F.col("decided").alias("newest"))
    order = Window.partitionBy("meter_id").orderBy(F.asc_nulls_first("arrived_at"), "batch_id")
    state = F.when(F.col("decided.outcome") == R.VALID, "ok").otherwise("fault")
    steps = known.unionByName(delivered).withColumn("decided", F.max("newest").over(order)).withColumn("state", state).withColumn(
        "was", F.lag("state", 1, "ok").over(order)
    )
    steps = staged(steps.drop("newest"), f"{out}/steps/load={load}-{attempt}")

    changed = steps.where("arrived_at IS NOT NULL AND state != was")
    holders = bridge(contracts, "phone", "email").drop("meter_pos").distinct()
    folder = lambda name: f"{out}/{name}/load={load}-{attempt}"
    staged(changed.join(holders, "meter_id", "left").select(
        "arrived_at", "batch_id", "meter_id", "contract_id", "state", "decided.ts", "decided.outcome", "phone", "email"
    ), folder("alerts"))
    staged(steps.groupBy("meter_id").agg(F.max("decided").alias("decided")), folder("state"))
    T.record(spark, out, load, attempt, [(name, None, folder(name)) for name in ("alerts", "state")])


def delivered(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The records of some ``deliveries``. Files of other ones are passed over."""
    batches = [r.batch_id for r in deliveries.select("batch_id").distinct().collect()]
    return feed.where(F.col("batch_id").isin(batches)).join(F.broadcast(deliveries), ["arrived_at", "batch_id"], "left_semi")


def start_alerts(spark: SparkSession, announced: str, feed_dir: str, out: str, checkpoint: str, contracts: DataFrame,
                 deliveries: int = 8) -> StreamingQuery:
    """Work through the deliveries announced so far, in the order in which they were.

    A load takes as many ``deliveries``, or more if many of them wait, as each
    load writes the state of all meters.
    """
    feed = spark.read.schema(FEED).parquet(feed_dir)
    files = files_per_load(spark.read.schema(ANNOUNCED).parquet(announced), deliveries)
    stream = spark.readStream.schema(ANNOUNCED).option("maxFilesPerTrigger", files).parquet(announced)
    return stream.writeStream.foreachBatch(
        lambda new, load: alert_holders(delivered(feed, new), load, out, contracts)
    ).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def written_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts so far."""
    folders = T.recorded(spark, out).get("alerts", {})
    return spark.read.schema(ALERTS).parquet(*folders.values()) if folders else spark.createDataFrame([], ALERTS)

"""Checkpointed incremental loading of reading deliveries.

Deliveries land in the feed folder as Parquet files, each delivered file's
records inside one of them, and are taken in the order in which they landed.
Every micro-batch is one load (see ``operators.day_loads``): it leaves merged
readings and errors, and dashboard figures that match them. The load's number is
the micro-batch's, so one that is repeated after a stop replaces itself.
Late readings are always accepted, so there is no watermark.

A load writes the days it touches anew, so files that wait are taken in a few
loads, however many they are: the work then grows with the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hydrolens.operators.day_loads import load_deliveries, write_first_figures
from hydrolens.schemas import FEED

#: Loads in which files that wait are taken, if they don't fit into one.
BACKLOG_LOADS = 2

#: Read tasks per core, if there are files for so many. Parsing is most of a load,
#: and with one task per core the last few files would keep the others waiting.
READS_PER_CORE = 4


def files_per_load(waiting: DataFrame, least: int) -> int:
    """Files of one load: ``least``, or more if many of them wait."""
    return max(least, -(-len(waiting.inputFiles()) // BACKLOG_LOADS))


def start_incremental(spark: SparkSession, feed_dir: str, out: str, checkpoint: str, stored: DataFrame, stored_errors: DataFrame,
                      files_per_batch: int = 8, available_now: bool = True) -> StreamingQuery:
    """Start the loader over ``feed_dir``; its tables are kept under ``out``.

    ``stored`` and ``stored_errors`` are the tables before the first load. They
    stay as they are and must be the same at every restart. A load takes
    ``files_per_batch`` files, or more if many of them wait at the start.
    """
    spark.conf.set("spark.sql.files.minPartitionNum", READS_PER_CORE * spark.sparkContext.defaultParallelism)
    write_first_figures(out, stored, stored_errors)
    files = files_per_load(spark.read.schema(FEED).parquet(feed_dir), files_per_batch)
    stream = spark.readStream.schema(FEED).option("maxFilesPerTrigger", files).parquet(feed_dir)
    writer = stream.writeStream.foreachBatch(
        lambda batch, number: load_deliveries(batch, number, out, stored, stored_errors)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

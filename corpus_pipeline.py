"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before it kept. All but the last
return the columns of ``documents``; every result is written to the shared
folder and read back, so a lost executor never sends a run back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.llm import jobs, language, mixing, packing, passages, simhash
from hydrolens.llm.batches import ready, saved
from hydrolens.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, with it as their ``lang``.

    The model is learned from the documents that state one. Texts that are
    null or hold no letter go.
    """
    ready(spark)
    docs = docs.select(*COLUMNS)
    found = language.identify(docs, language.learn(docs))
    return found.where(F.col("language.lang") != language.UNKNOWN).withColumn("lang", F.col("language.lang")).select(*COLUMNS)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group, one with its smallest doc_id.

    Rows that repeat a doc_id, or have none, are grouped by their texts like all
    others. A group without any doc_id keeps one row too, and so do rows that are
    the same in every column.
    """
    docs = docs.select(*COLUMNS).withColumn("_key", F.unhex(F.sha2(F.to_json(F.struct(*COLUMNS)), 256)))
    # Row numbers stand in for doc_ids; the texts themselves are not written again.
    rows = docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.col("doc_id").alias("_id"), "_key")
    groups = simhash.near_duplicates(rows, keep=("_id", "_key"))
    first = F.min(F.struct(F.col("_id").isNull(), "_id", "_key"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._key")
    return docs.dropDuplicates(["_key"]).join(kept, "_key", "left_semi").select(*COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too.

    A text that repeats nothing stays as it is, white space included; a
    document of which nothing is left goes.
    """
    cut = passages.without_repeats(docs.select(*COLUMNS))
    changed = F.col("repeats.n_removed") > 0
    return cut.where(~changed | (F.col("repeats.kept") != "")).withColumn(
        "text", F.when(changed, F.col("repeats.kept")).otherwise(F.col("text"))
    ).withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights, whole, one row per epoch.

    Rows that share a doc_id, or have none, are taken equally often.
    """
    ready(spark)
    picks = mixing.mix(docs.withColumn("domain", jobs.domain_of(F.col("source"))), jobs.WEIGHTS)
    times = picks.groupBy(F.col("doc_id").alias("_id")).agg((F.max("epoch") + 1).alias("_times"))
    taken = docs.join(times, F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents and their places in training sequences."""
    ready(spark)
    return packing.pack(docs, packing.read_tokenizer(spark, jobs.tokenizer_file()))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_per_group),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(ready(spark), sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

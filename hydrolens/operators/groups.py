"""Groups of things that are linked, directly or over others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.session import run_dir
from hydrolens.sources.tables import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``first``, the smallest node it reaches, for every linked node but
    the smallest of each group itself.

    ``links`` has columns a and b, a > b, of any type with an order. Each round
    first ties a node's larger neighbours to its smallest one, then its smaller
    ones. This shortens chains fast, and a node with very many links costs one
    minimum, combined before the shuffle. Every round is written, so that
    lineage stays short and a lost executor costs one round at most.
    """
    spark = links.sparkSession
    save = lambda df: staged(df, run_dir(spark, "links"))
    links, before = save(links), None
    while True:
        both = links.union(links.select("b", "a"))
        least = save(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = save(smaller.union(least).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("first"))
        before = now

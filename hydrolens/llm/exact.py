"""Groups of documents that say exactly the same, white space aside.

Rows are combined where they lie before anything is sent, then in salted parts
of each digest, then over all parts. So a text with very many copies is never
gathered in one task. Every step compares the whole content, not its digest
alone.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.batches import saved

WHITE_SPACE = " \t\n\x0b\f\r"
#: Parts in which the copies of one text are combined first.
SALTS = 32
#: More than any difference between two doc_ids.
ID_SPAN = Decimal(10**20)


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def winners(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Size of each group and the row that stays: most characters, then smallest doc_id."""
    return rows.groupBy("digest", "content", *keys).agg(
        F.sum("size").alias("size"), F.max("n_chars").alias("n_chars"),
        F.max_by("doc_id", "rank").alias("doc_id"), F.max("rank").alias("rank"),
    )


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and digest.

    Texts are equal if they are the same without ASCII white space; a null text
    counts as empty. Of equal texts the longest original stays, then the one
    with the smallest doc_id (null last), so exactly one row of a group is
    ``kept``, also among rows that share a doc_id. ``digest`` may be any
    function of the content: texts that merely share a digest stay apart.
    Other columns of ``docs`` are not looked at.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.length(text).alias("n_chars"),
        F.translate(text, WHITE_SPACE, "").alias("content"),
    ).withColumn("digest", digest(F.col("content")))
    # One number that orders by length, then by doc_id, fits a hash aggregate.
    place = F.coalesce(F.col("doc_id").cast("decimal(20,0)"), F.lit(ID_SPAN / 10).cast("decimal(20,0)"))
    ranked = rows.withColumns({
        "size": F.lit(1).cast("long"),
        "rank": F.col("n_chars").cast("decimal(10,0)") * F.lit(ID_SPAN).cast("decimal(21,0)") - place,
    })
    found = winners(winners(ranked, F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")))
    kept = [F.col("doc_id").alias("keep_id"), F.col("n_chars").alias("keep_chars"), F.col("size").alias("group_size")]
    # Written first: only a join of two shuffled tables can have its hot keys split.
    groups = saved(found.select("digest", *kept), "copy-groups")

    same = ["digest"]
    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    if not shared.isEmpty():  # different texts share a digest, so they are matched by content
        groups, same = found.select("digest", "content", *kept), ["digest", "content"]
    # Rows alike in all of this can't be told apart, so they travel as a count.
    alike = rows.groupBy(*same, "doc_id", "n_chars").agg(F.count("*").alias("times"))
    first = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars"))
    return alike.join(groups, same).select(
        "doc_id", "keep_id", "group_size", first.alias("first"), "digest",
        F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("copy"),
    ).select("doc_id", "keep_id", "group_size", (F.col("first") & (F.col("copy") == 1)).alias("kept"), "digest")

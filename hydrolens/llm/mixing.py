"""Mixing document sources to target weights by budgets on a tree.

The levels (domain, language, source) form a tree. A token budget is handed
down from its root: siblings share their parent's budget by weight. A node can
use no more than its documents offer in a number of epochs; what it cannot use
goes to its siblings first, and only what no sibling can use is left to the
level above. Each leaf then takes documents epoch by epoch: whole epochs, and
from the last one a prefix of its documents in a seeded order.

Everything here is DataFrame operations. Running totals go through hash slots,
so a source with a large share of all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.llm.batches import saved

LEVELS = ("domain", "lang", "source")
MOST_EPOCHS = 4
#: Weight of each value of a level among its siblings; others weigh 1.
Weights = dict[str, dict[str, float]]


def words_in(text: Column) -> Column:
    """Number of white-space separated words, the unit of budgets here."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def weight_of(level: str, weights: Weights) -> Column:
    known = [F.lit(x) for pair in weights.get(level, {}).items() for x in (pair[0], float(pair[1]))]
    return F.coalesce(F.try_element_at(F.create_map(*known), F.col(level)), F.lit(1.0)) if known else F.lit(1.0)


def share_out(nodes: DataFrame) -> DataFrame:
    """Replace each parent's ``budget`` by its children's own.

    Children that reach their ``offer`` first are those with the least offer
    per weight. They get all of it; the others share the rest by weight.
    """
    group = Window.partitionBy("parent")
    order = group.orderBy(F.col("offer") / F.col("weight"), "path")
    before = F.coalesce(F.sum("offer").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = nodes.withColumn("full", F.col("offer") * weight <= F.col("weight") * (F.col("budget") - before))
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("offer")).otherwise(0)).over(group)
    among = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(group)
    part = F.col("weight") * F.try_divide(rest, among)
    return full.withColumn("budget", F.when(F.col("full"), F.col("offer").cast("double")).otherwise(part)).drop("full")


def budgets(leaves: DataFrame, budget: int, weights: Weights, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """The token ``budget`` of every leaf; nodes of weight 0 or less get none.

    ``leaves`` has the level columns and ``offer``, the tokens a leaf can give.
    """
    out = leaves
    for level in levels:
        out = out.withColumn(f"{level}_weight", weight_of(level, weights)).where(F.col(f"{level}_weight") > 0)
    given = None
    for depth, level in enumerate(levels):
        path = F.struct(*levels[:depth + 1]).alias("path")
        parent = F.struct(F.lit("all"), *levels[:depth]).alias("parent")
        nodes = out.groupBy(parent, path).agg(
            F.sum("offer").alias("offer"), F.first(f"{level}_weight").alias("weight")
        )
        if given is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            above = given.select(F.struct(F.lit("all"), "path.*").alias("parent"), "budget")
            nodes = nodes.join(above, "parent")
        given = share_out(nodes)
    return given.select("path", F.floor("budget").alias("budget"))


def mix(
    docs: DataFrame, weights: Weights, tokens: Column | None = None, budget: int | None = None,
    epochs: int = MOST_EPOCHS, seed: int = 0, levels: tuple[str, ...] = LEVELS,
) -> DataFrame:
    """The documents each leaf takes: doc_id, the levels, epoch, tokens, taken.

    One row per document and epoch (from 0) it is taken in. ``taken`` is less
    than ``tokens`` only for the document at the end of a leaf's prefix.
    ``budget`` defaults to all tokens of ``docs``. A null level value is a node
    of its own, repeated rows are documents of their own, and a document
    without tokens is taken as often as its leaf has whole epochs.
    """
    size = words_in(F.col("text")) if tokens is None else tokens
    rows = saved(docs.select(F.col("doc_id").cast("long"), F.struct(*levels).alias("path"), size.alias("tokens")), "sizes")
    total = rows.groupBy("path").agg(F.sum("tokens").alias("total"))
    if budget is None:
        budget = rows.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    leaves = total.select("path.*", (F.col("total") * epochs).alias("offer"))
    shares = saved(budgets(leaves, budget, weights, levels).join(total, "path").select(
        "path",
        F.coalesce(F.floor(F.try_divide("budget", "total")), F.lit(0)).cast("int").alias("whole"),
        F.when(F.col("total") > 0, F.col("budget") % F.greatest("total", F.lit(1))).otherwise(0).alias("rest"),
    ), "budgets")

    placed = rows.join(shares, "path").withColumn("order", F.xxhash64("doc_id", F.lit(seed), "whole"))
    placed = placed.withColumn("slot", F.shiftrightunsigned("order", 52))
    slots = placed.groupBy("path", "slot").agg(F.sum("tokens").alias("sum"))
    running = Window.partitionBy("path").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("path", "slot", F.coalesce(F.sum("sum").over(running), F.lit(0)).alias("before"))
    inner = Window.partitionBy("path", "slot").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    at = placed.withColumn("upto", F.sum("tokens").over(inner)).join(slots, ["path", "slot"])
    start = F.col("before") + F.col("upto") - F.col("tokens")
    last = F.when(start < F.col("rest"), F.array(F.struct(
        F.col("whole").alias("epoch"), F.least(F.col("tokens"), F.col("rest") - start).alias("taken")
    )))
    every = F.transform(
        F.when(F.col("whole") > 0, F.sequence(F.lit(0), F.col("whole") - 1)).otherwise(F.array().cast("array<int>")),
        lambda e: F.struct(e.alias("epoch"), F.col("tokens").alias("taken")),
    )
    none = F.filter(every, lambda _: F.lit(False))
    picks = at.select("doc_id", "path.*", "tokens", F.explode(F.concat(every, F.coalesce(last, none))).alias("pick"))
    return picks.select("doc_id", *levels, "pick.epoch", "tokens", "pick.taken")

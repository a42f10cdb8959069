"""Contracts whose category doesn't fit the way their meters are used."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.functions.text import strip
from hydrolens.operators.contracts import bridge, classify_contracts
from hydrolens.session import run_dir
from hydrolens.sources.tables import staged

#: Parts of the contracts that are each judged by a model of the other parts.
PARTS = 4
#: Hours of the day at which meters report, and the shares of consumption read there.
HOURS = (0, 8, 16)
TRAITS = [*[f"share_{h}" for h in HOURS], "level"]


def usage(contracts: DataFrame, readings: DataFrame) -> DataFrame:
    """Per contract: readings with a known consumption, its share at each hour, and its level.

    Readings are summed per meter before they meet the contracts, and a meter
    listed twice counts once.
    """
    on_the_hour = lambda h: (F.hour("ts") == h) & (F.minute("ts") == 0)
    per_meter = readings.where("consumption IS NOT NULL").groupBy("meter_id").agg(
        F.count("*").alias("readings"), F.sum("consumption").alias("total"),
        *[F.sum(F.when(on_the_hour(h), F.col("consumption")).otherwise(0)).alias(f"at_{h}") for h in HOURS],
    )
    sums = bridge(contracts).select("contract_id", "meter_id").distinct().join(per_meter, "meter_id").groupBy("contract_id").agg(
        *[F.sum(c).alias(c) for c in ("readings", "total", *[f"at_{h}" for h in HOURS])]
    )
    share = lambda c: F.when(F.col("total") > 0, F.col(c) / F.col("total")).otherwise(0.0)
    return sums.select(
        "contract_id", "readings", *[share(f"at_{h}").alias(f"share_{h}") for h in HOURS],
        F.log1p(F.greatest(F.col("total") / F.col("readings"), F.lit(0.0))).alias("level"),
    )


def suspect_categories(contracts: DataFrame, readings: DataFrame, least: int = 30, parts: int = PARTS) -> DataFrame:
    """The chance that each contract is residential, and whether its category says otherwise.

    Contracts with fewer than ``least`` readings are left out. Contracts without
    a category description get a score but can't be suspect. Each part of the
    contracts is scored by a model of the others, so that a wrong category can't
    vouch for itself. Where the others have no category at all, the score is 0.5.
    """
    described = strip(F.col("category_desc"))
    known = contracts.select("contract_id", ((described != "") & described.isNotNull()).alias("known"))
    label = classify_contracts(contracts).join(known, "contract_id").select(
        "contract_id", F.when(F.col("known"), F.col("residential")).alias("residential")
    )
    used = usage(contracts, readings).where(F.col("readings") >= least).join(label, "contract_id").withColumns({
        "part": F.pmod(F.xxhash64("contract_id"), F.lit(parts)).cast("int"), "label": F.col("residential").cast("double"),
    })
    used = staged(used, run_dir(contracts.sparkSession, "usage"))
    labelled = {r.part: r.n for r in used.where("label IS NOT NULL").groupBy("part").agg(F.count("*").alias("n")).collect()}
    rows = VectorAssembler(inputCols=TRAITS, outputCol="features").transform(used)

    def scored(part: int) -> DataFrame:
        judged = rows.where(F.col("part") == part)
        if not any(n for p, n in labelled.items() if p != part):
            return judged.withColumn("score", F.lit(0.5))
        model = LogisticRegression(regParam=0.01).fit(rows.where((F.col("part") != part) & F.col("label").isNotNull()))
        return model.transform(judged).withColumn("score", vector_to_array("probability")[1])

    return reduce(DataFrame.unionByName, [scored(p).select("contract_id", "residential", "readings", "score") for p in range(parts)]).select(
        "*", (F.col("residential") != (F.col("score") >= 0.5)).alias("suspect")
    )

"""Contract search and nested reading views.

Terms are resolved once per distinct trimmed term and joined back to the
searches, so a term asked many times (the busiest contract, say) costs one
resolution and a skew-split join rather than one task holding every copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.functions.money import money_text
from hydrolens.functions.text import blank_to, strip
from hydrolens.functions.timefmt import display
from hydrolens.operators.contracts import bridge
from hydrolens.operators.dashboard import slice_at

UNKNOWN = "Unknown"


def nested_reading() -> Column:
    """A reading as shown in lookups and snapshots."""
    return F.struct(
        F.col("meter_id"),
        blank_to(F.col("model"), UNKNOWN).alias("model"),
        blank_to(F.col("status"), UNKNOWN).alias("status"),
        display(F.col("ts")).alias("ts"),
        F.coalesce(F.col("register"), F.lit(0)).alias("register"),
        F.coalesce(F.col("consumption"), F.lit(0)).alias("consumption"),
        money_text(F.col("charge_usd")).alias("charge"),
    )


def contract_readings(contracts: DataFrame, readings: DataFrame, ts: str, *cols: str) -> DataFrame:
    """(contract, list position, reading at ``ts`` of the meter there)."""
    return bridge(contracts, *cols).join(slice_at(readings, ts), "meter_id", "inner")


def nest_readings(joined: DataFrame, keys: list[str], order: str = "meter_pos") -> DataFrame:
    """Per ``keys``, the readings as an array ordered by ``order``.

    Each group holds one contract's readings at one time, bounded by its meter
    list, so collecting it is safe.
    """
    items = F.struct(F.col(order).alias("_o"), nested_reading().alias("r"))
    return joined.groupBy(*keys).agg(F.array_sort(F.collect_list(items)).alias("_items")).select(
        *keys, F.transform("_items", lambda x: x["r"]).alias("readings")
    )


def contract_readings_nested(contracts: DataFrame, readings: DataFrame, ts: str) -> DataFrame:
    """Each contract with a reading at ``ts``, its readings in meter-list order."""
    joined = contract_readings(contracts, readings, ts)
    nested = nest_readings(joined, ["contract_id"])
    return contracts.select("contract_id", "name", "zone").join(nested, "contract_id", "inner")


def trimmed_terms(terms: DataFrame) -> DataFrame:
    return terms.select("search_id", strip(F.col("term")).alias("t"))


def distinct_terms_of(terms: DataFrame) -> DataFrame:
    """Distinct non-empty trimmed terms; an empty search matches nothing, not
    the empty holder names of companies."""
    return trimmed_terms(terms).select("t").filter(F.col("t") != "").distinct()


def _id_tier(distinct_terms: DataFrame, contracts: DataFrame) -> DataFrame:
    return distinct_terms.join(
        contracts.select(F.col("contract_id").alias("t"), F.col("contract_id")), "t", "inner"
    ).select("t", "contract_id", F.lit(1).alias("tier"))


def _name_tier(distinct_terms: DataFrame, contracts: DataFrame) -> DataFrame:
    return distinct_terms.join(
        contracts.select(F.col("name").alias("t"), "contract_id"), "t", "inner"
    ).select("t", "contract_id", F.lit(2).alias("tier"))


def _meter_tier(distinct_terms: DataFrame, contracts: DataFrame) -> DataFrame:
    return distinct_terms.join(
        bridge(contracts).select(F.col("meter_id").alias("t"), "contract_id"), "t", "inner"
    ).select("t", "contract_id", F.lit(3).alias("tier")).distinct()


def tier_matches(terms: DataFrame, contracts: DataFrame, with_meter: bool = True) -> DataFrame:
    """(t, contract_id, tier) for the first tier that matches each distinct term."""
    distinct_terms = distinct_terms_of(terms)
    tiers = _id_tier(distinct_terms, contracts).unionByName(_name_tier(distinct_terms, contracts))
    if with_meter:
        tiers = tiers.unionByName(_meter_tier(distinct_terms, contracts))
    best = tiers.groupBy("t").agg(F.min("tier").alias("tier"))
    return tiers.join(best, ["t", "tier"], "inner")


TIER_NAMES = {1: "id", 2: "name", 3: "meter"}


def search_outcomes(terms: DataFrame, contracts: DataFrame) -> DataFrame:
    """Searches and distinct matched contracts per resolving tier, 'none' for misses."""
    matches = tier_matches(terms, contracts)
    tier_name = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in TIER_NAMES.items() for x in (F.lit(k), F.lit(v))]), F.col("tier")),
        F.lit("none"),
    )
    per_term = matches.groupBy("t").agg(F.min("tier").alias("tier"))
    searches = trimmed_terms(terms).join(per_term, "t", "left").groupBy(tier_name.alias("tier")).agg(
        F.count("*").alias("searches")
    )
    used = trimmed_terms(terms).select("t").distinct()
    contracts_per_tier = (
        matches.join(used, "t", "left_semi")
        .groupBy(tier_name.alias("tier")).agg(F.count_distinct("contract_id").alias("contracts"))
    )
    return searches.join(contracts_per_tier, "tier", "left").select(
        "tier", "searches", F.coalesce("contracts", F.lit(0)).cast("bigint").alias("contracts")
    )


def contract_detail(terms: DataFrame, contracts: DataFrame, readings: DataFrame, ts: str) -> DataFrame:
    """One contract per search: by id, else the smallest id among name
    matches, with its readings at ``ts`` and an outcome: 'found',
    'no contract', 'no meters' or 'no readings'."""
    distinct_terms = distinct_terms_of(terms)
    by_id = _id_tier(distinct_terms, contracts)
    by_name = _name_tier(distinct_terms, contracts).groupBy("t").agg(
        F.min("contract_id").alias("contract_id"), F.min("tier").alias("tier")
    )
    both = by_id.unionByName(by_name)
    chosen = both.groupBy("t").agg(F.min_by("contract_id", "tier").alias("contract_id"))
    lists = contracts.select("contract_id", (F.coalesce(F.size("meters"), F.lit(0)) > 0).alias("has_meters"))
    found = contracts.join(chosen, "contract_id", "left_semi")
    nested = nest_readings(contract_readings(found, readings, ts), ["contract_id"])
    resolved = chosen.join(lists, "contract_id", "left").join(nested, "contract_id", "left")
    outcome = (
        F.when(F.col("contract_id").isNull(), F.lit("no contract"))
        .when(~F.col("has_meters"), F.lit("no meters"))
        .when(F.col("readings").isNull(), F.lit("no readings"))
        .otherwise(F.lit("found"))
    )
    return trimmed_terms(terms).join(resolved, "t", "left").select(
        "search_id", "contract_id", outcome.alias("outcome"),
        F.when(outcome == "found", F.col("readings")).alias("readings"),
    )


def identify_contracts(terms: DataFrame, contracts: DataFrame, readings: DataFrame, ts: str) -> DataFrame:
    """All contracts of the first matching tier (id, name, meter) that have a
    reading at ``ts``; a search with none gives one row with NULLs."""
    matches = tier_matches(terms, contracts).select("t", "contract_id")
    found = contracts.join(matches, "contract_id", "left_semi")
    nested = nest_readings(contract_readings(found, readings, ts), ["contract_id"])
    kept = matches.join(nested, "contract_id", "inner")
    # A left join gives each search its kept contracts, or one row of NULLs.
    return trimmed_terms(terms).join(kept, "t", "left").select("search_id", "contract_id", "readings")


def readings_for_meters(readings: DataFrame, meters: DataFrame, ts: str) -> DataFrame:
    """Readings at ``ts`` whose meter is in the ``meter_id`` column of ``meters``."""
    return slice_at(readings, ts).join(meters.select("meter_id"), "meter_id", "left_semi")

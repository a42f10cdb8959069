"""Suggestions for map searches that found nothing.

Texts are compared without case, accents and extra spaces. Holders may also
differ by a few typing errors. They are found without comparing every search
with every holder: cut into one piece more than errors are allowed, a holder has
a piece that no error touches, and the search holds that piece close to its place.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.functions.text import WHITESPACE_CLASS, strip
from hydrolens.operators.contracts import bridge
from hydrolens.operators.customers import holder
from hydrolens.operators.search import distinct_terms_of, tier_matches, trimmed_terms

#: Typing errors allowed in a holder.
ERRORS = 2


@cache
def plain_letters() -> tuple[str, str]:
    """Characters with accents and the letters they become; accents alone, which come last, become nothing."""
    plain, accents = {}, []
    for c in map(chr, range(0x80, 0x110000)):
        rest = "".join(x for x in unicodedata.normalize("NFD", c) if not unicodedata.category(x).startswith("M"))
        if not rest:
            accents.append(c)
        elif rest != c and len(rest) == 1:
            plain[c] = rest
    return "".join([*plain, *accents]), "".join(plain.values())


def simplified(text: str) -> Column:
    """Lower case, no accents, single spaces."""
    letters = F.translate(F.lower(text), *plain_letters())
    return strip(F.regexp_replace(letters, f"{WHITESPACE_CLASS}+", " "))


def piece(text: Column, length: Column, i: int, errors: int, shift: int = 0) -> Column:
    """Piece ``i`` of a text of ``length``, read from ``text`` at its place moved by
    ``shift``, together with both numbers. Null if that place is before the text."""
    start, end = (F.floor(length * k / (errors + 1)).cast("int") for k in (i, i + 1))
    return F.when(start + shift >= 0, F.concat_ws(":", length, F.lit(i), F.substring(text, start + shift + 1, end - start)))


def own_pieces(text: Column, errors: int = ERRORS) -> Column:
    """The pieces of a text to be found."""
    return F.array(*[piece(text, F.length(text), i, errors) for i in range(errors + 1)])


def possible_pieces(text: Column, errors: int = ERRORS) -> Column:
    """The pieces that texts within ``errors`` of ``text`` may share with it."""
    off = range(-errors, errors + 1)
    return F.array_distinct(F.array_compact(F.array(*[
        F.when(F.length(text) + d > 0, piece(text, F.length(text) + d, i, errors, s)) for d in off for i in range(errors + 1) for s in off
    ])))


def search_suggestions(terms: DataFrame, contracts: DataFrame, errors: int = ERRORS) -> DataFrame:
    """The closest contract ids, meter ids and holders for each search without a result.

    Ids must be equal once simplified; holders may differ by ``errors``
    insertions, deletions or replacements. All of the closest are returned, with
    the number of contracts that have them. Each text is worked on once, however
    often it is searched for or used.
    """
    names = contracts.select("contract_id", F.col("contract_id").alias("suggestion"), F.lit(0).alias("most")).unionByName(
        bridge(contracts).select("contract_id", F.col("meter_id").alias("suggestion"), F.lit(0).alias("most"))
    ).unionByName(contracts.select("contract_id", holder().alias("suggestion"), F.lit(errors).alias("most")))
    names = names.distinct().groupBy("suggestion").agg(
        F.count_distinct("contract_id").alias("contracts"), F.max("most").alias("most")
    ).withColumn("name", simplified("suggestion")).where("name != ''")
    whole = lambda c: F.array(F.concat(F.lit("="), c))
    names = names.withColumn("key", F.explode(F.when(F.col("most") > 0, own_pieces(F.col("name"), errors)).otherwise(whole("name"))))

    missed = distinct_terms_of(terms).join(tier_matches(terms, contracts), "t", "left_anti")
    missed = missed.withColumn("term", simplified("t")).where("term != ''")
    asked = missed.select("term").distinct().withColumn(
        "key", F.explode(F.concat(whole("term"), possible_pieces(F.col("term"), errors)))
    )
    near = asked.join(names, "key").withColumn("distance", F.levenshtein("term", "name", errors)).where(
        "distance BETWEEN 0 AND most"
    ).select("term", "suggestion", "distance", "contracts").distinct()
    closest = near.groupBy("term").agg(F.min("distance").alias("distance"))
    found = missed.join(near.join(closest, ["term", "distance"]), "term")
    return trimmed_terms(terms).join(found, "t").select("search_id", "suggestion", "distance", "contracts")

"""I-Match fingerprints of documents over randomised lexicons.

Only terms that are neither common nor rare in the corpus count. Each lexicon
is a random subset of them; a document's distinct terms in a lexicon are sorted
and hashed as one. Small edits leave most of these hashes as they were, so the
share of equal hashes tells how alike two texts are. Lexicons come in several
sizes, because a short text has few terms in a small one and a long text is
sure to change in a large one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM = re.compile(r"\w+")
#: Terms in fewer or more of the documents than these shares are left out. The
#: lower one bounds the lexicon by the terms of a mean document times 1,000.
RARE, COMMON = 1e-3, 0.1
#: Each lexicon holds one in so many terms.
SIZES = (4, 16, 64, 256, 1024)
LEXICONS_PER_SIZE = 8
#: An odd factor per lexicon draws its terms from their hashes.
DRAWS = np.random.default_rng(1).integers(0, 2**63, len(SIZES) * LEXICONS_PER_SIZE, np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = np.repeat(SIZES, LEXICONS_PER_SIZE).astype(np.uint64) - np.uint64(1)
#: Distinct terms counted in a Python worker before they are handed on.
HELD = 500_000
NOTHING = "-" * 8


def terms_of(text: str | None) -> set[str]:
    """Distinct lower-cased terms of a text."""
    return set(TERM.findall((text or "").lower()))


def lexicon(docs: DataFrame, rare: float = RARE, common: float = COMMON) -> DataFrame:
    """Terms whose document frequency lies in the band, over all rows of ``docs``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = Counter(), 0
        for f in frames:
            rows += len(f)
            for text in f["text"]:
                seen.update(terms_of(text))
            if len(seen) > HELD:
                yield pd.DataFrame({"term": seen.keys(), "n": seen.values()})
                seen.clear()
        # No term is empty, so the empty one can carry the number of documents.
        seen[""] = rows
        yield pd.DataFrame({"term": seen.keys(), "n": seen.values()})

    counts = docs.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    # The number of documents bounds every count, so it is the greatest of them.
    total = docs.count()
    return counts.where((F.col("term") != "") & F.col("n").between(rare * total, common * total)).select("term")


def fingerprint(terms: set[str], known: set[str] | frozenset[str]) -> str:
    """Eight hex digits per lexicon; dashes where the text has no term of it.

    A text without any term in the band is judged by all its terms.
    """
    chosen = terms & known or terms
    hashes = np.sort(np.fromiter((xxhash.xxh64_intdigest(t) for t in chosen), np.uint64, len(chosen)))
    # All sizes are powers of two, so a lexicon's terms are those whose low bits are 0.
    drawn = (hashes * DRAWS[:, None] >> np.uint64(40) & MASKS[:, None]) == 0
    out = []
    for mine in drawn:
        part = hashes[mine].tobytes()
        out.append(xxhash.xxh32_hexdigest(part) if part else NOTHING)
    return "".join(out)


def fingerprints(docs: DataFrame, terms: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each text column of ``columns`` under its new name.

    Equal texts get equal fingerprints; null counts as empty. Other columns stay
    as they are.
    """
    known = docs.sparkSession.sparkContext.broadcast({r["term"] for r in terms.toLocalIterator()})

    # Neighbouring rows often share a text, so the last few are remembered.
    @F.pandas_udf(", ".join(f"`{name}` string" for name in columns.values()))
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        words = known.value
        of = lru_cache(8)(lambda text: fingerprint(terms_of(text), words))
        for texts in batches:
            texts = texts if isinstance(texts, tuple) else (texts,)  # one column arrives bare
            yield pd.DataFrame([[of(t) for t in row] for row in zip(*texts)], columns=list(columns.values()), dtype=object)

    found = docs.withColumn("_found", run(*columns))
    return found.withColumns({new: F.col(f"_found.`{new}`") for new in columns.values()}).drop("_found")


def likeness(a: str, b: str) -> Column:
    """Share of lexicons with equal hashes, of those in which either text has a
    term; 1 for two texts without terms."""
    parts = F.sequence(F.lit(0), F.lit(len(SIZES) * LEXICONS_PER_SIZE - 1))
    at = lambda text, i: F.substring(F.col(text), i * 8 + 1, F.lit(8))
    used = F.filter(parts, lambda i: (at(a, i) != NOTHING) | (at(b, i) != NOTHING))
    same = F.filter(used, lambda i: at(a, i) == at(b, i))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.size(same) / F.greatest(F.size(used), F.lit(1)))

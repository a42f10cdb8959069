"""Exact copies against a plain Python version; all texts are made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from hydrolens.llm.batches import ready
from hydrolens.llm.exact import exact_copies

TEXTS = [
    "the river rose", "the river  rose", "the\triver rose\n", "theriverrose", "The river rose", "a b", "ab", "a b",
    "", None, " \n ", "x" * 50_000, "x" * 50_000 + " ", "ñandú 12", "ñandú12", "12",
]
ROWS = [(i, t) for i, t in enumerate(TEXTS)] + [(100 + i, "many copies") for i in range(300)] + [
    (7, "a b"), (7, "a b"), (None, "a b"), (None, "only here"), (None, "only here"), (-5, "12"),
]


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate({c: None for c in b" \t\n\x0b\f\r"}), []).append((-len(t or ""), i is None, i))
    out = []
    for text, members in groups.items():
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        sha = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, members[0][2], len(members), k == 0, sha) for k, (_, _, i) in enumerate(members)]
    return sorted(out, key=repr)


def result(df):
    return sorted(map(tuple, df.withColumn("digest", F.lower(F.hex("digest"))).collect()), key=repr)


def test_copies_match_plain_version(spark):
    docs = ready(spark).createDataFrame(ROWS, "doc_id long, text string").withColumn("digest", F.lit(1)).withColumn("kept", F.lit(2))
    assert result(exact_copies(docs.repartition(5))) == expected(ROWS)


def test_texts_that_share_a_digest_stay_apart(spark):
    docs = ready(spark).createDataFrame(ROWS, "doc_id long, text string")
    weak = exact_copies(docs, lambda content: F.encode(F.substring(content, 1, 1), "utf-8"))
    without_digest = lambda rows: sorted((r[:4] for r in rows), key=repr)
    assert without_digest(result(weak)) == without_digest(expected(ROWS))


def test_no_documents(spark):
    assert exact_copies(ready(spark).createDataFrame([], "doc_id long, text string")).collect() == []

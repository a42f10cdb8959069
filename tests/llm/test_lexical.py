"""Ranked search against scoring every document; all texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hydrolens.llm import lexical
from hydrolens.llm.batches import ready, saved

WORDS = [f"{a}{b}" for a in ("river", "Meter", "água", "x", "re") for b in ("", "s", "1", "ing", "É", "o")] + ["the"] * 9


def made_up_docs():
    pick = random.Random(3)
    texts = [" ".join(pick.choices(WORDS, k=pick.choice([1, 3, 20, 60, 300]))) for _ in range(150)]
    texts += [texts[3]] * 15 + [None, "", " ,. ", "the " * 20_000, texts[5] + " rare-term RARE", "ßÀ thin"]
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(None, texts[3]), (4, texts[3]), (4, texts[3])]


QUERIES = [
    (1, "The river, the METER and the xing!"), (2, "rare term"), (3, "unknown"), (4, None), (5, ""), (6, WORDS[3] + "?" + WORDS[20]),
    (7, "the the the"), (8, " ".join(WORDS)),
]


def split(text):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(rows, queries, k):
    docs = [(i, Counter(split(t))) for i, t in rows if split(t)]
    number, total = len(docs), sum(c.total() for _, c in docs)
    out = []
    for item, text in queries:
        scores = []
        for i, count in docs:
            m = 10 + 90 * count.total() * number // total
            score = 0
            for t in set(split(text)):
                df = sum(t in c for _, c in docs)
                if df:
                    score += math.floor(1000 * math.log((2 * number + 2) / (2 * df + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
            if score:
                scores.append((-score, i is None, i))
        out += [(item, n + 1, i, -s) for n, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]
    return out


def test_search_matches_scoring_every_document(spark):
    rows = made_up_docs()
    docs = ready(spark).createDataFrame(rows, "doc_id long, text string").withColumn("bits", F.lit("x"))
    index = saved(lexical.build_index(docs.repartition(4)), "test-index")
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    for k in (10, 3):
        assert sorted(map(tuple, lexical.search(index, queries, k).collect())) == expected(rows, QUERIES, k)


def test_queries_in_several_passes(spark, monkeypatch):
    rows = made_up_docs()
    index = saved(lexical.build_index(ready(spark).createDataFrame(rows, "doc_id long, text string")), "test-index")
    monkeypatch.setattr(lexical, "QUERY_TERMS", 15)
    found = lexical.search(index, spark.createDataFrame(QUERIES, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == expected(rows, QUERIES, 10)


def test_few_blocks_are_held_at_once(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_DOCS", 5)
    docs = ready(spark).createDataFrame(made_up_docs(), "doc_id long, text string").coalesce(1)
    index = saved(lexical.build_index(docs), "test-index", **lexical.WRITTEN)
    files = [pq.ParquetFile(f.removeprefix("file:").replace("///", "/")).metadata for f in index.inputFiles()]
    groups = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(groups) == index.count() > 20 and max(groups) <= 4


def test_no_documents_or_queries(spark):
    docs = ready(spark).createDataFrame([(1, "the river"), (2, None)], "doc_id long, text string")
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    none = saved(lexical.build_index(docs.where("doc_id = 2")), "test-index")
    some = saved(lexical.build_index(docs), "test-index")
    assert lexical.search(none, queries).collect() == []
    assert lexical.search(some, queries.limit(0)).collect() == []

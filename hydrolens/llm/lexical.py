"""Ranked search for terms, over bit-sliced signatures of the documents.

The index holds documents in blocks. A block has one bit per document for each
position of its signatures, so a term's documents are the AND of a few bit rows.
Signatures may show a term where it isn't, never miss one, and tell terms that
occur once from repeated ones. The weighted sum of a query's bit rows is
therefore an upper bound of every document's score. The texts, kept in the
block, are read and scored exactly for all documents whose bound reaches the
best scores found so far.
"""

from __future__ import annotations

import math
import re
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Bits of a signature that each term sets.
PROBES = 2
#: Signature bits for each distinct term, at least half of it.
BITS_PER_TERM = 16
#: Marks the hash of a term that occurs more than once.
REPEATED = np.uint64(0x9E3779B97F4A7C15)
#: Terms of all queries together that are sent to the tasks at once, roughly.
QUERY_TERMS = 500_000
#: Most documents of a block, and most characters unless one text is longer.
BLOCK_DOCS, BLOCK_CHARACTERS = 1024, 1 << 22
#: Writer options of an index. A row takes several MB, and Parquet would gather
#: at least 100 of them before it looks at their size.
WRITTEN = {"parquet.block.row.count.limit": 4}
NO_ID = 2**63 - 1
BLOCK = (
    "doc_ids array<long>, lengths array<long>, most array<long>, width long, bits binary, texts array<string>, "
    "terms array<binary>, term_docs array<long>"
)


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, in UTF-8; only A-Z are lower-cased."""
    return TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


def hashes(terms) -> np.ndarray:
    return np.array(list(map(xxhash.xxh64_intdigest, terms)), np.uint64)


def positions(h: np.ndarray, width: int) -> np.ndarray:
    """The ``PROBES`` signature positions of each hash; ``width`` is a power of two."""
    step = h >> np.uint64(32) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step & np.uint64(width - 1)).astype(np.int64) for i in range(PROBES)])


def index_block(docs: list[tuple[int, str]]) -> list[tuple]:
    """The index row of some documents of about equal length; none if they have no terms."""
    found = [(i, t, c) for i, t in docs if (c := Counter(terms_of(t)))]
    if not found:
        return []
    ids, texts, counts = zip(*found)
    width = 1 << (BITS_PER_TERM * max(map(len, counts)) - 1).bit_length() - 1
    doc = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
    known = Counter(chain.from_iterable(counts))
    number = dict(zip(known, range(len(known))))
    h = hashes(known)[np.array([number[t] for c in counts for t in c])]
    again = np.array([n > 1 for c in counts for n in c.values()])
    bits = np.zeros((width, len(counts)), bool)
    bits[positions(h, width), doc] = True
    bits[positions(h[again] ^ REPEATED, width), doc[again]] = True
    return [(
        ids, [c.total() for c in counts], [max(c.values()) for c in counts], width,
        np.packbits(bits, axis=1).tobytes(), texts, list(known), list(known.values()),
    )]


def build_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text), to be written with ``WRITTEN`` and searched.

    Documents without a term, null texts included, can't be found and are left
    out. A null doc_id is kept. Other columns of ``docs`` are not looked at.
    """
    def row(docs: list[tuple[int, str]]) -> pd.DataFrame:
        return pd.DataFrame(index_block(docs), columns=[c.split()[0] for c in BLOCK.split(", ")])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        alike: dict[int, list[tuple[int, str]]] = {}
        for f in frames:
            for doc_id, text in zip(f["doc_id"], f["text"]):
                size = len(text or "").bit_length()
                held = alike.setdefault(size, [])
                held.append((doc_id, text))
                if len(held) == BLOCK_DOCS or len(held) << size > BLOCK_CHARACTERS:
                    yield row(alike.pop(size))
        yield from map(row, alike.values())

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(doc_id, "text").mapInPandas(run, BLOCK)


class Queries:
    """Queries with their term weights, and the search of one index block."""

    def __init__(self, queries: list[list[bytes]], weight: dict[bytes, int], docs: int, total: int, k: int):
        self.k, self.docs, self.total = k, docs, total
        self.vocabulary = {t: i for i, t in enumerate(sorted({t for q in queries for t in q} & weight.keys()))}
        self.weights = np.array([weight[t] for t in self.vocabulary], np.int64)
        self.terms = [np.array([self.vocabulary[t] for t in dict.fromkeys(q) if t in weight], np.int64) for q in queries]
        self.hashes = hashes(self.vocabulary)

    def share(self, times, length):
        """What a term adds for each point of weight, in exact integers."""
        spread = 8 * (10 + 90 * length * self.docs // self.total)
        return 10**9 * times // (1000 * times + spread)

    def bits(self, block) -> tuple[np.ndarray, np.ndarray]:
        """Of each term and document, whether the term may be in it, and more than once; eight documents to a byte."""
        rows = np.frombuffer(block.bits, np.uint8).reshape(block.width, -1)
        once = np.bitwise_and.reduce(rows[positions(self.hashes, block.width)])
        more = np.bitwise_and.reduce(rows[positions(self.hashes ^ REPEATED, block.width)]) & once
        return once, more

    def points(self, text: str, length: int) -> dict[int, int]:
        """What each term of the vocabulary that is in a document adds to its score."""
        known = Counter(t for t in map(self.vocabulary.get, terms_of(text)) if t is not None)
        return {t: int(self.weights[t]) * self.share(n, length) for t, n in known.items()}

    def search(self, block, best: list[list[tuple[int, int]]]) -> None:
        """Take the block's documents into each query's ``best``: (-score, doc_id), sorted."""
        once, more = self.bits(block)
        lengths = np.asarray(block.lengths, np.int64)
        first = self.share(np.ones_like(lengths), lengths)
        further = self.share(np.asarray(block.most, np.int64), lengths) - first
        may = lambda x, terms: np.unpackbits(x[terms], axis=1, count=len(lengths)).astype(float)
        read: dict[int, dict[int, int]] = {}
        for terms, found in zip(self.terms, best):
            weights = self.weights[terms].astype(float)
            bound = first * (weights @ may(once, terms)) + further * (weights @ may(more, terms))
            least = -found[-1][0] if len(found) == self.k else 1
            near = np.flatnonzero(bound >= least)
            for d in near[np.argsort(-bound[near], kind="stable")]:
                if len(found) == self.k and bound[d] < -found[-1][0]:
                    break
                if d not in read:
                    read[d] = self.points(block.texts[d], int(lengths[d]))
                score = sum(read[d].get(t, 0) for t in terms.tolist())
                if score > 0:
                    insort(found, (-score, int(block.doc_ids[d])))
                    del found[self.k:]


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of each query's ``k`` best documents.

    ``index`` is a written ``build_index`` table, ``queries`` has ``item_id`` and
    ``text``. Equal scores go by ascending doc_id, null last. Documents that
    score nothing are left out, so a query without known terms has no rows.
    Rows that share an item_id are searched for together, as one text.
    """
    spark = index.sparkSession
    docs, total = index.agg(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    items = queries.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    # Whole queries are dealt to as many passes as their texts need.
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = math.ceil(size / 5 / QUERY_TERMS) or 1
    found = []
    for n in range(passes if docs else 0):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).collect()
        asked = [terms_of(r.text) for r in part]
        wanted = spark.createDataFrame([(t,) for t in {t for q in asked for t in q}], "term binary")
        frequency = index.select(F.explode(F.arrays_zip(F.col("terms").alias("term"), F.col("term_docs").alias("docs"))).alias("t"))
        frequency = frequency.select("t.*").join(F.broadcast(wanted), "term")
        weight = {
            bytes(r.term): math.floor(1000 * math.log((2 * docs + 2) / (2 * r.n + 1)))
            for r in frequency.groupBy("term").agg(F.sum("docs").alias("n")).collect()
        }
        found.append(search_pass(index, [r.item_id for r in part], Queries(asked, weight, docs, total, k)))
    if not found:
        return spark.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item_id").cast(queries.schema["item_id"].dataType), "rank",
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score",
    )


def search_pass(index: DataFrame, item_ids: list, queries: Queries) -> DataFrame:
    """Each task's best documents for one set of queries."""
    sent = index.sparkSession.sparkContext.broadcast((item_ids, queries))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, asked = sent.value
        best: list[list[tuple[int, int]]] = [[] for _ in ids]
        for f in frames:
            for block in f.itertuples():
                asked.search(block, best)
        rows = [(i, d, -s) for i, found in zip(ids, best) for s, d in found]
        yield pd.DataFrame(rows, columns=["item_id", "doc_id", "score"])

    kind = "long" if all(isinstance(i, int) for i in item_ids) else "string"
    return index.select("doc_ids", "lengths", "most", "width", "bits", "texts").mapInPandas(run, f"item_id {kind}, doc_id long, score long")

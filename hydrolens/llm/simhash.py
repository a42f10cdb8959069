"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A document's 64-bit fingerprint keeps, bit by bit, what most of its word
shingles' hashes say. Documents whose fingerprints differ in few bits are
linked, and everything reachable over links is one group.

Finding the links: with at most ``radius`` differing bits, two of
``radius + 2`` blocks of the fingerprint agree, so fingerprints meet in one
bucket per pair of blocks. Inside a bucket they are stored as vertical bit
planes; one query updates 64 distances per machine word with carry-save
counters, and words whose distances all exceed the radius are dropped early.
Buckets of any size are cut into slices that are compared pair by pair, and a
slice pair returns links to its groups' smallest members only, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.batches import saved, whole_groups

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
#: Expected members of a bucket slice; a task holds two slices at a time.
SLICE = 1024
SEED = 42
BUCKET = ["bucket", "key", "low", "high"]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space. Fewer words than a
    shingle make one shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 8192):
        part = hashes[start:start + 8192].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, columns to ``keep`` and the ``fingerprint`` (bigint) for every row of ``docs``."""

    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in text], dtype="int64")

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keep, of("text").alias("fingerprint"))


def near_pairs(prints: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) within a group whose prints differ in ``radius`` bits or fewer.

    ``group`` numbers the groups from 0 in sorted order. Each group fills whole
    64-lane words, so one word never mixes groups.
    """
    sizes = np.bincount(group)
    words = -(-sizes // 64)
    first_word = np.cumsum(words) - words
    rank = np.arange(len(prints)) - (np.cumsum(sizes) - sizes)[group]
    lane = first_word[group] * 64 + rank
    member = np.full(words.sum() * 64, -1)
    member[lane] = np.arange(len(prints))
    lanes = np.zeros(len(member), "<u8")
    lanes[lane] = prints
    bits = np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    empty = np.packbits(member < 0, bitorder="little").view("<u8")

    todo = words[group] - rank // 64  # words from a member's own one to its group's last
    ends = np.cumsum(todo)
    full = np.uint64(2**64 - 1)
    width = radius.bit_length()
    for start in range(0, int(ends[-1]), 1 << 15):
        task = np.arange(start, min(start + (1 << 15), int(ends[-1])))
        query = np.searchsorted(ends, task, side="right")
        word = lane[query] // 64 + task - (ends - todo)[query]
        own = word == lane[query] // 64
        upto = np.where(lane[query] % 64 == 63, full, (np.uint64(2) << (lane[query] % 64).astype(np.uint64)) - np.uint64(1))
        over = empty[word] | np.where(own, upto, np.uint64(0))
        # Counters start so high that they overflow at radius + 1 differing bits.
        spare = 2**width - 1 - radius
        count = [np.full(len(task), full if spare >> b & 1 else 0, np.uint64) for b in range(width)]
        for p in range(BITS):
            carry = planes[p][word] ^ (np.uint64(0) - (prints[query] >> np.uint64(p) & np.uint64(1)))
            for b in range(width):
                count[b], carry = count[b] ^ carry, count[b] & carry
            over |= carry
            if p % 8 == 7:
                keep = over != full
                if not keep.any():
                    break
                if not keep.all():
                    query, word, over = query[keep], word[keep], over[keep]
                    count = [c[keep] for c in count]
        else:
            row, bit = np.nonzero(np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield query[row], member[word[row] * 64 + bit]


def smallest_reachable(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n numbered members, the smallest one it reaches over ``pairs``."""
    label = np.arange(n)
    for a, b in pairs:
        a, b = np.concatenate([a, np.arange(n)]), np.concatenate([b, label])
        while (label[a] != label[b]).any():
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
            label = label[label]
    return label


def links(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a > b) that connect all ``nodes`` within ``radius`` bits of each other.

    ``nodes`` has one row per distinct ``fingerprint``, with its ``node`` number.
    """
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    masks = [int(np.array([x | y], np.uint64).view(np.int64)[0]) for x, y in combinations(blocks, 2)]
    keyed = nodes.select(
        "node", "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("bucket", "key"),
    )
    sizes = keyed.groupBy("bucket", "key").count().where("count > 1")
    met = keyed.join(sizes, ["bucket", "key"]).withColumn("slices", F.ceil(F.col("count") / SLICE).cast("int"))
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    met = met.select(
        "bucket", "key", "node", "fingerprint", mine.alias("mine"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"),
    ).select(
        "bucket", "key", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
        "node", "fingerprint",
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in whole_groups(frames, BUCKET):
            if f.empty:
                continue
            node, prints = f["node"].to_numpy(), f["fingerprint"].to_numpy(np.int64).view(np.uint64)
            group = (f[BUCKET] != f[BUCKET].shift()).any(axis=1).cumsum().to_numpy() - 1
            root = smallest_reachable(len(f), near_pairs(prints, group, radius))
            linked = root != np.arange(len(f))
            yield pd.DataFrame({"a": node[linked], "b": node[root[linked]]})

    return (
        met.repartition(*BUCKET).sortWithinPartitions(*BUCKET, "node")
        .mapInPandas(run, "a long, b long").distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches, for every node with a link.

    ``edges`` holds links a > b. Large-star and small-star steps alternate
    until nothing changes; each round is one minimum per node, combined before
    the shuffle, and is written to the shared folder, so lineage stays short.
    """
    edges, before = saved(edges, "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(small.union(low).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        before = now


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included. Null and empty texts have fingerprint zero and are
    linked like any other. Rows with a null doc_id get the group of their
    fingerprint. Columns to ``keep`` follow; others of ``docs`` are not looked at.
    """
    prints = saved(fingerprints(docs, shingle_words, keep), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = components(links(nodes.where("node IS NOT NULL"), radius))
    grouped = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id")
    )
    # Written first: only a join of two shuffled tables can have its hot keys split.
    return prints.join(saved(grouped, "fingerprint-groups"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", *keep
    )

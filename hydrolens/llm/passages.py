"""Removal of passages that occur more than once in a corpus.

A window is ``width`` consecutive words. Every word covered by a window whose
word sequence also starts anywhere else, in the same document or another, is
removed; windows are judged on the texts as they arrive.

The corpus is its own reference, so nothing about it can be broadcast. Instead
each window is stood for by an anchor, the smallest hash among its short word
runs: equal windows have equal anchors, and neighbouring windows mostly share
one. Windows are looked at one by one only where their anchor occurs twice,
and texts that are copies of each other are looked at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.llm.batches import saved

WIDTH = 35
#: Words in the runs that anchors are chosen from.
RUN = 8
#: Rows of one anchor from which its windows are counted in parts, and the parts.
HOT, PARTS = 10_000, 32
REMOVED = "n_words long, n_removed long, kept string"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, split at ASCII white space; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of word runs put together from the hashes of their halves."""
    h = left * np.uint64(0x9E3779B97F4A7C15) ^ (right + np.uint64(0x632BE59BD9B4E019))
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(32)


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, from the words' hashes."""
    out, have, part, size = None, 0, hashes, 1
    while True:
        if width & size:
            out = part if out is None else joined(out[:len(part) - have], part[have:])
            have += size
        if have == width:
            return out[:max(0, len(hashes) - width + 1)]
        part = joined(part[:-size], part[size:]) if len(part) > size else part[:0]
        size *= 2


def smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbouring values."""
    size = 1
    while 2 * size <= span:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = span - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def windows(words: list[bytes], width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and anchor of every window of a text, in order, and all anchors of
    the text, each as often as its run occurs there."""
    if len(words) < width:
        return (np.zeros(0, np.int64),) * 3
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(RUN, width)
    run = runs(hashes, size)
    anchor = smallest(run, width - size + 1)
    chosen = anchor[np.r_[True, anchor[1:] != anchor[:-1]]]
    return runs(hashes, width).view(np.int64), anchor.view(np.int64), run[np.isin(run, chosen)].view(np.int64)


def remove(text: str | None, starts: np.ndarray | None, width: int = WIDTH) -> tuple[int, int, str]:
    """Number of words, number removed, and the kept words joined by one space.

    ``starts`` are the windows to remove; None removes nothing.
    """
    words = words_of(text)
    if starts is None or not len(starts):
        return len(words), 0, b" ".join(words).decode("utf-8", "surrogatepass")
    step = np.zeros(len(words) + 1, int)
    np.add.at(step, starts, 1)
    np.add.at(step, np.asarray(starts) + width, -1)
    kept = np.flatnonzero(np.cumsum(step)[:-1] == 0)
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode("utf-8", "surrogatepass")


def repeated_rows(rows: DataFrame) -> DataFrame:
    """``_text`` and ``start`` of the rows whose ``window`` occurs more than once.

    A window may occur in a large share of all documents. Those with a ``part`` are
    therefore first counted within their part, and only the single rows and one
    row of each part are compared with the other parts. The rest need no second look.
    """
    part = Window.partitionBy("window", "part").orderBy("_text", "start")
    whole = part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns({"near": F.count("*").over(whole), "place": F.row_number().over(part)})
    # The conditions use the counts, so that both branches read the same shuffled rows.
    again = rows.where(F.col("near") > F.when(F.col("part").isNull() | (F.col("place") > 1), 1).otherwise(F.col("near")))
    first = rows.where(F.when(F.col("part").isNotNull(), F.col("place")) == 1)
    first = first.withColumn("all", F.sum("near").over(Window.partitionBy("window"))).where("all > 1")
    return again.select("_text", "start").union(first.select("_text", "start"))


def without_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with a column ``repeats``: n_words, n_removed and the kept text.

    All columns of ``docs`` stay as they are, whatever their names; only one
    called ``repeats`` is replaced. Null and
    empty texts have no words. Rows that repeat a text of at least ``width``
    words lose all of it. Texts are told apart by what they say, so rows that
    share a doc_id, or have none, are judged like any other.
    """
    names = {f"c{i}": c for i, c in enumerate(docs.columns)}  # so that no column clashes with those below
    text = F.col(f"c{docs.columns.index('text')}")
    keyed = docs.toDF(*names).withColumn("_key", F.unhex(F.md5(F.coalesce(text, F.lit("")))))

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({
                "_key": f["_key"], "anchors": [windows(words_of(t), width)[2] for t in f["text"]],
            })

    found = keyed.select("_key", text.alias("text")).mapInPandas(find, "_key binary, anchors array<long>")
    # From here on a number, shorter than the key, stands for each distinct text.
    texts = saved(found.groupBy("_key").agg(
        F.count("*").alias("_copies"), F.first("anchors").alias("anchors")
    ).withColumn("_text", F.monotonically_increasing_id()), "anchors")
    each = texts.select("_text", F.explode("anchors").alias("anchor"))
    # Written first: only a join of two shuffled tables can have its hot keys split.
    twice = saved(each.groupBy("anchor").count().where("count > 1"), "repeated-anchors")
    shared = each.join(twice, "anchor").groupBy("_text").agg(
        F.collect_set("anchor").alias("_shared"), F.collect_set(F.when(F.col("count") > HOT, F.col("anchor"))).alias("_hot")
    )
    shared = saved(texts.drop("anchors").join(shared, "_text", "left"), "shared-anchors")

    def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Copies may be spread over tasks and be looked at once in each. That adds
        # only to the counts of windows that repeat anyway.
        seen = set()
        for f in frames:
            out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, int), np.zeros(0, float))]
            for number, text, wanted, hot in zip(f["_text"], f["text"], f["_shared"], f["_hot"]):
                if wanted is not None and number not in seen:
                    seen.add(number)
                    window, anchor, _ = windows(words_of(text), width)
                    at = np.flatnonzero(np.isin(anchor, wanted))
                    part = np.where(np.isin(anchor[at], hot), number % PARTS, np.nan)
                    out.append((window[at], np.full(len(at), number), at, part))
            yield pd.DataFrame(dict(zip(["window", "_text", "start", "part"], map(np.concatenate, zip(*out)))))

    # Both joins below read the same shuffled texts, so neither filters them first
    # and the first one names all columns too.
    every = F.array(*[F.col(c).isNull() for c in names]).alias("_every")
    looked = (
        keyed.join(shared, "_key", "left").select("_text", text.alias("text"), "_shared", "_hot", every)
        .mapInPandas(look, "window long, _text long, start int, part double")
    )
    starts = repeated_rows(looked).groupBy("_text").agg(F.collect_set("start").alias("_starts"))
    known = shared.drop("_shared", "_hot").join(starts, "_text", "left")

    @F.pandas_udf(REMOVED)
    def cut(text: pd.Series, copies: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for t, n, s in zip(text, copies, starts):
            if n > 1:
                s = np.arange(max(0, len(words_of(t)) - width + 1))
            rows.append(remove(t, s, width))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    # Filters on a deterministic function's result would run it a second time.
    return keyed.join(known, "_key", "left").withColumn("repeats", cut.asNondeterministic()(text, "_copies", "_starts")).select(
        *[F.col(c).alias(name) for c, name in names.items() if name != "repeats"], "repeats"
    )

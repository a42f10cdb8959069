"""Language identification from words, backing off to character n-grams.

A known word scores by its log frequency in each language. A word that is not
known is scored by its character n-grams, from the longest length of which any
is known. The model holds every word and n-gram with at least a fixed share of
all that were counted in its language, so a rare language keeps its words beside
common ones, and the size per language has a bound that no corpus exceeds.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.batches import saved

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 4
#: Least share of a language's counted words: at most 500,000 words of each are kept.
WORD_SHARE = 2e-6
#: Least share of a language's counted n-grams of one length: at most 100,000 of each are kept.
GRAM_SHARE = 1e-5
#: Distinct words counted in a Python worker before they are handed on.
HELD = 300_000
#: Rows of the score table of one worker; unknown words make way when it is full.
ROWS = 1_000_000
UNKNOWN = "und"


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return WORD.findall((text or "").lower())


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word between its two end marks."""
    marked = f"<{word}>"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def count_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts (lang, size, part, n) of the n-grams in counted words, added up in
    part so that few rows are shuffled."""
    seen: dict[tuple[str, int], Counter] = defaultdict(Counter)
    table = lambda: pd.DataFrame(
        [(*key, part, n) for key, parts in seen.items() for part, n in parts.items()], columns=["lang", "size", "part", "n"]
    )
    for f in frames:
        for lang, word, n in zip(f["lang"], f["part"], f["n"]):
            for size in range(1, LONGEST + 1):
                parts = seen[lang, size]
                for part in grams(word, size):
                    parts[part] += n
        if sum(map(len, seen.values())) > HELD:
            yield table()
            seen.clear()
    yield table()


def learn(docs: DataFrame) -> DataFrame:
    """Counts (lang, size, part, n) of the frequent words (size 0) and n-grams
    in all rows of ``docs`` with a lang and a text."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, Counter] = {}
        table = lambda: pd.DataFrame(
            [(lang, w, n) for lang, words in seen.items() for w, n in words.items()], columns=["lang", "part", "n"]
        )
        for f in frames:
            for lang, text in zip(f["lang"], f["text"]):
                seen.setdefault(lang, Counter()).update(words_of(text))
            if sum(map(len, seen.values())) > HELD:
                yield table()
                seen.clear()
        yield table()

    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    words = saved(
        rows.mapInPandas(count, "lang string, part string, n long").groupBy("lang", "part").agg(F.sum("n").alias("n")),
        "words",
    )
    parts = words.mapInPandas(count_grams, "lang string, size int, part string, n long")
    parts = parts.groupBy("lang", "size", "part").agg(F.sum("n").alias("n"))
    counts = saved(words.select("lang", F.lit(0).alias("size"), "part", "n").union(parts), "word-parts")
    totals = counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    least = F.when(F.col("size") == 0, WORD_SHARE).otherwise(GRAM_SHARE) * F.col("total")
    return counts.join(F.broadcast(totals), ["lang", "size"]).where(F.col("n") >= least).select("lang", "size", "part", "n")


class Scores(dict):
    """Row of the score table for each word; unknown words get theirs on first sight."""

    def __init__(self, langs: list[str], counts: pd.DataFrame):
        super().__init__()
        self.langs = langs
        self.new: list[str] = []
        self.grams: dict[str, int] = {}
        gram_logs = [np.zeros((1, len(langs)), np.float32)]  # for words without a known n-gram
        self.known: dict[str, int] = {}
        for size, group in counts.groupby("size"):
            wide = group.pivot_table(index="part", columns="lang", values="n", aggfunc="sum")
            wide = wide.reindex(columns=langs).fillna(0.0)
            share = wide / np.maximum(1.0, wide.sum())
            logs = np.log(share.to_numpy() + 0.1 * (WORD_SHARE if size == 0 else GRAM_SHARE)).astype(np.float32)
            if size == 0:
                self.known, word_logs = dict(zip(wide.index, range(len(wide)))), logs
            else:
                self.grams.update(zip(wide.index, range(len(self.grams) + 1, len(self.grams) + 1 + len(wide))))
                gram_logs.append(logs)
        self.gram_table = np.concatenate(gram_logs)
        self.table = np.zeros((max(ROWS, 2 * len(self.known)), len(langs)), np.float32)
        if self.known:
            self.table[:len(self.known)] = word_logs
        self.update(self.known)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = row = len(self)
        return row

    def score_new(self) -> None:
        """Fill the rows of the words first seen since the last call: the mean of
        their n-grams of the longest length of which any is known."""
        found, starts = [], []
        for word in self.new:
            starts.append(len(found))
            for n in range(LONGEST, 0, -1):
                known = [self.grams[g] for g in grams(word, n) if g in self.grams]
                if known:
                    break
            found += known or [0]
        sums = np.add.reduceat(self.gram_table[found], starts)
        self.table[len(self) - len(starts):len(self)] = sums / np.diff([*starts, len(found)])[:, None]
        self.new.clear()

    def best(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood of a typical word."""
        if not self.langs or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        words = words_of(text)
        total = np.zeros(len(self.langs))
        for at in range(0, len(words), 100_000):
            if len(self) + 100_000 > len(self.table):
                self.clear()
                self.update(self.known)
            rows = list(map(self.__getitem__, words[at:at + 100_000]))
            if self.new:
                self.score_new()
            total += self.table[rows].sum(axis=0, dtype=float)
        mean = total / len(words)
        odds = np.exp(mean - mean.max())
        return self.langs[int(mean.argmax())], float(1 / odds.sum())


@lru_cache(maxsize=1)
def scores_of(shared: Broadcast) -> Scores:
    """One score table per Python worker, kept from task to task."""
    return Scores(*shared.value)


def identify(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``docs`` with a column ``language``: the predicted lang and a score from 0 to 1.

    Texts that are null or hold no letter, and all texts if the model is empty,
    get ``und`` with score 0. Ties go to the first language in alphabetical
    order. The other columns of ``docs`` stay as they are.
    """
    counts = model.toPandas()
    shared = docs.sparkSession.sparkContext.broadcast((sorted(counts["lang"].unique()), counts))

    @F.pandas_udf("lang string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = scores_of(shared)
        for texts in batches:
            yield pd.DataFrame([scores.best(t) for t in texts], columns=["lang", "score"])

    # Filters on a deterministic function's result would run it a second time.
    return docs.withColumn("language", run.asNondeterministic()("text"))

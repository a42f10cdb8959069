"""Words that are spelling variants of more frequent ones.

Words are near if one inserted, deleted or replaced character makes them equal.
To find near words, each is cut into grams of variable length: a gram starts at
every position and grows while it is among the corpus's frequent grams, so that
few words share it. One edit affects only grams that lie across it. Of two grams
that don't overlap, at least one is therefore found in every near word as well,
and only the two shortest such lists of words need to be read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.batches import saved, whole_groups

#: Shortest gram; words need two of them.
SHORTEST = 3
#: Longest gram that is counted; grams are at most one longer.
COUNTED = 6
#: Words that may share a gram before it grows, and most grams that do.
SHARED, FREQUENT = 100, 100_000
#: Words of one gram that are compared in one task.
SLICE = 20_000
#: Distinct words that a task counts before it passes them on.
HELD = 200_000
#: Pairs of words looked at in one step.
STEP = 1 << 21


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts.

    Words are runs of Latin letters up to U+00FF; only A-Z are lower-cased. Null
    texts have none. Other columns of ``docs`` are not looked at.
    """
    run_of_letters = re.compile(f"[a-z\\u00C0-\\u00FF]{{{least_length},}}")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count: Counter[str] = Counter()
        for f in frames:
            for text in f["text"].dropna():
                lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                count.update(run_of_letters.findall(lower))  # of bytes, only A-Z change
                if len(count) > HELD:
                    yield pd.DataFrame(list(count.items()), columns=["word", "n"], dtype=object)
                    count.clear()
        yield pd.DataFrame(list(count.items()), columns=["word", "n"], dtype=object)

    return docs.select("text").mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least_count
    )


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that more than a bound of the words share, ``FREQUENT`` at most, with their counts."""
    at = lambda q: F.transform(F.sequence(F.lit(1), F.length("word") - q + 1), lambda i: F.substring(F.col("word"), i, F.lit(q)))
    grams = words.where(F.length("word") >= COUNTED).select(
        F.explode(F.flatten(F.array(*[at(q) for q in range(SHORTEST, COUNTED + 1)]))).alias("gram")
    )
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    bound = max(SHARED, letters * (COUNTED - SHORTEST + 1) // FREQUENT)
    return {r.gram: r["count"] for r in grams.groupBy("gram").count().where(F.col("count") > bound).collect()}


def grams_of(word: str, shorter: int, frequent: dict[str, int]) -> list[str]:
    """The gram at every position, for comparing words of ``shorter`` letters with as many or one more."""
    grams = []
    for p in range(len(word) - SHORTEST + 1):
        q = SHORTEST
        while q < shorter - SHORTEST and p + q < len(word) and word[p:p + q] in frequent:
            q += 1
        grams.append(word[p:p + q])
    return grams


def rarest_pair(grams: list[str], frequent: dict[str, int]) -> tuple[str, str]:
    """Two grams that don't overlap, those that the fewest words share."""
    cost = [frequent.get(g, 0) + 1 / len(g) for g in grams]
    after = list(range(len(grams)))  # the rarest gram from each position on
    for p in range(len(grams) - 2, -1, -1):
        if cost[after[p + 1]] < cost[p]:
            after[p] = after[p + 1]
    pairs = [(cost[p] + cost[after[p + len(g)]], p) for p, g in enumerate(grams) if p + len(g) < len(grams)]
    first = min(pairs)[1]
    return grams[first], grams[after[first + len(grams[first])]]


def letters_of(words: pd.Series) -> np.ndarray:
    """One row of code points per word, with zeros after its end."""
    width = int(words.str.len().max()) + 2
    return words.to_numpy(f"U{width}").view(np.uint32).reshape(len(words), width)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of code points differ by one edit; ``b`` is as long as ``a`` or longer by one."""
    differs = a != b
    first = differs.argmax(axis=1)
    replaced = (differs.sum(axis=1) == 1) & (b[np.arange(len(b)), first] != 0) & (a[np.arange(len(a)), first] != 0)
    moved = (a[:, :-1] != b[:, 1:]) & (np.arange(a.shape[1] - 1) >= first[:, None])
    same_length = (a != 0).sum(axis=1) == (b != 0).sum(axis=1)
    return np.where(same_length, replaced, ~moved.any(axis=1))


def near_in_groups(f: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of near words that share a gram; ``f`` is sorted by ``gram``."""
    letters = letters_of(f["word"])
    bits = np.where(letters > 0, np.uint64(1) << (letters % 64).astype(np.uint64), np.uint64(0))
    found_letters = np.bitwise_or.reduce(bits, axis=1)
    group = (f["gram"] != f["gram"].shift()).cumsum().to_numpy()
    asks = f["asks"].to_numpy(bool)
    asking, asked = np.flatnonzero(asks), np.flatnonzero(~asks)
    low, high = (np.searchsorted(group[asked], group[asking], side) for side in ("left", "right"))
    ends = np.cumsum(high - low)
    for start in range(0, int(ends[-1]) if len(ends) else 0, STEP):
        pair = np.arange(start, min(start + STEP, int(ends[-1])))
        one = np.searchsorted(ends, pair, side="right")
        a, b = asking[one], asked[pair - (ends - high)[one]]
        close = np.bitwise_count(found_letters[a] ^ found_letters[b]) <= 2
        a, b = a[close], b[close]
        near = one_edit(letters[a], letters[b])
        yield a[near], b[near]


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """``word``, a ``near`` word and its count ``near_n``, in both directions, maybe repeated."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = frequent.value
        for f in frames:
            rows = []
            for word, n in zip(f["word"], f["n"]):
                spread = xxhash.xxh32_intdigest(word.encode("utf-8", "surrogatepass"))
                for shorter in range(max(least_length, len(word) - 1), len(word) + 1):
                    grams = grams_of(word, shorter, known)
                    for g in set(grams):
                        part = spread % (known.get(g, 0) // SLICE + 1)
                        rows.append((f"{shorter} {part} {g}", False, word, n))
                for g in {*rarest_pair(grams, known)}:
                    for part in range(known.get(g, 0) // SLICE + 1):
                        rows.append((f"{len(word)} {part} {g}", True, word, n))
            yield pd.DataFrame(rows, columns=["gram", "asks", "word", "n"])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in whole_groups(frames, ["gram"]):
            if f.empty:
                continue
            word, n = f["word"].to_numpy(), f["n"].to_numpy()
            for a, b in near_in_groups(f):
                a, b = np.r_[a, b], np.r_[b, a]
                yield pd.DataFrame({"word": word[a], "near": word[b], "near_n": n[b]})

    lists = words.mapInPandas(cut, "gram string, asks boolean, word string, n long")
    return lists.repartition("gram").sortWithinPartitions("gram").mapInPandas(compare, "word string, near string, near_n long")


def variants(words: DataFrame, least_length: int = 7, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n for each row of ``words`` (word, n).

    ``n_near`` counts a word's near words. ``form`` is the one of largest n, ties
    to the smallest, if that is at least ``times`` the word's own n; else null.
    ``root`` is the last word reached over forms. Words must be distinct and have
    ``least_length`` letters, six or more.
    """
    words = saved(words.select("word", "n"), "words")
    # Dealt by word once, for the repeated pairs and for the counts.
    near = near_words(words, least_length).repartition("word").dropDuplicates(["word", "near"])
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))
    enough = F.col("near_n") >= times * F.col("n")
    found = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("near")).alias("form"), F.when(enough, F.col("near_n")).alias("form_n"),
    ), "word-forms")
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Counts grow at each step by ``times``, so their digits bound the steps; each join doubles those taken.
    for _ in range(len(str(found.agg(F.max("form_n")).first()[0] or 0)).bit_length()):
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

"""Packing of tokenised documents into full training sequences.

The packing is planned on the histogram of piece lengths, which has as many
entries as a sequence has tokens however large the corpus is. Patterns of up
to three lengths that fill a sequence are fitted to the histogram by
non-negative least squares, their repeat counts are rounded down, and what is
left is packed best-fit, longest first. Every piece then finds its place in the
plan by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import cache
from unicodedata import normalize

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hydrolens.llm.batches import saved

SEQUENCE = 2048
END = np.zeros(1, "<u4").tobytes()
#: Buckets that share out the ranking of one length's pieces over tasks.
RANK_BUCKETS = 1024
#: Remembered words per Python worker, about 200 MB.
KNOWN_WORDS = 1_000_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def letters_encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """The tokenizer's merges over bytes, for single runs of lower-case letters.

    Ids rise in merge order, which is what ranks are. The byte 255, which no
    text holds, stands for the end of a word.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as their own character
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    ranks = {}
    for token, i in json.loads(tokenizer_json)["model"]["vocab"].items():
        letters = token.removesuffix("</w>")
        if all(c in byte_of for c in letters) and not token.startswith("<|"):
            ranks[bytes(byte_of[c] for c in letters) + b"\xff" * (letters != token)] = i
    return tiktoken.Encoding("letters", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})


class WordEncoder:
    """Token ids of a text as little-endian 32-bit numbers, word by word.

    The tokenizer cuts at white space and never merges across it, so a text's
    ids are those of its words in a row. Words repeat, so most are looked up.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = letters_encoder(tokenizer_json)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            for word in set(words).difference(self.known):
                self.known[word] = self.learn(word)
            return b"".join(map(self.known.__getitem__, words))

    def learn(self, word: str) -> bytes:
        """The ids of one word; closing punctuation is looked up apart."""
        stem = word.rstrip(".,;:!?")
        lower = normalize("NFC", stem).lower()
        if not lower.isalpha() or "Σ" in stem:  # capital sigma has two lower-case forms
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        out = np.array(self.letters._encode_single_piece(lower.encode() + b"\xff"), "<u4").tobytes()
        if len(stem) == len(word):
            return out
        end = word[len(stem):]
        if end not in self.known:
            self.known[end] = self.learn(end)
        return out + self.known[end]


@cache
def encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(tokenizer_json)


def cut(docs: DataFrame, tokenizer_json: str, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of at most ``sequence`` tokens: every document's ids, then id 0.

    Only documents longer than a sequence are cut. A null text counts as empty,
    so it is one piece of one token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(shared.value)
        for f in frames:
            rows = []
            for doc_id, text in zip(f["doc_id"], f["text"]):
                if len(words.known) > KNOWN_WORDS:
                    words.known.clear()
                ids = words.encode(text or "") + END
                for piece, at in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[at:at + 4 * sequence]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, PIECES)


def filling_patterns(left: np.ndarray) -> np.ndarray:
    """Patterns of two or three lengths that add up to a whole sequence.

    Every pair is one, and for each length the triple with the largest stock."""
    size = len(left) - 1
    stock = np.where(left > 0, left, -np.inf)
    stock[0] = 0.0  # no further document
    best, with_ = np.full(size + 1, -np.inf), np.zeros(size + 1, int)
    for total in range(size + 1):
        pair = np.minimum(np.where(np.arange(total + 1) == 0, np.inf, stock[:total + 1]),
                          np.where(np.arange(total, -1, -1) == 0, np.inf, stock[total::-1]))
        with_[total] = pair.argmax()
        best[total] = pair[with_[total]]
    first = np.flatnonzero((left > 0) & (best[::-1] > 0))
    first = first[first > 0]
    second = with_[size - first]
    triples = np.stack([first, second, size - first - second], axis=1)
    one = np.flatnonzero((left[1:-1] > 0) & (left[-2:0:-1] > 0)) + 1
    pairs = np.stack([one, size - one, 0 * one], axis=1)
    return np.unique(np.sort(np.concatenate([triples, pairs]), axis=1), axis=0)


def repeat_counts(patterns: np.ndarray, left: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeats of the patterns whose lengths come closest to ``left``
    in least squares, by accelerated projected gradient steps."""
    goal = left.astype(float)
    goal[0] = 0.0
    use = lambda x: np.bincount(patterns.ravel(), np.repeat(x, 3), len(left)) * (np.arange(len(left)) > 0)
    # The largest row sum times the largest column sum bounds the curvature.
    step = 1.0 / (3.0 * max(1, np.bincount(patterns.ravel(), minlength=len(left))[1:].max()))
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        gap = goal - use(y)
        gap[0] = 0.0
        new = np.maximum(0.0, y + step * gap[patterns].sum(axis=1))
        t, old = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        x, y = new, new + (old - 1) / t * (new - x)
    return x


def best_fit(left: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Pack the counted lengths longest first, each into the fullest sequence that
    still has room; equal sequences are handled together."""
    size = len(left) - 1
    room: dict[int, list[tuple[int, dict[int, int]]]] = {}
    free: list[int] = []

    def put(space: int, copies: int, lengths: dict[int, int]) -> None:
        if space not in room:
            room[space] = []
            insort(free, space)
        room[space].append((copies, lengths))

    for length in range(size, 0, -1):
        n = int(left[length])
        while n:
            at = bisect_left(free, length)
            if at == len(free):
                each = size // length
                if n >= each:
                    put(size - each * length, n // each, {length: each})
                    n %= each
                else:
                    put(size - n * length, 1, {length: n})
                    n = 0
                continue
            space = free[at]
            copies, lengths = room[space].pop()
            if not room[space]:
                del room[space], free[at]
            each = min(space // length, n)
            filled = min(copies, n // each)
            put(space - each * length, filled, {**lengths, length: lengths.get(length, 0) + each})
            if copies > filled:
                put(space, copies - filled, lengths)
            n -= each * filled
    return [p for groups in room.values() for p in groups]


def plan(histogram: dict[int, int], sequence: int = SEQUENCE, rounds: int = 3) -> pd.DataFrame:
    """Where the pieces of each length go.

    One row per length and kind of sequence: the pieces ranked ``from_rank`` on
    fill ``copies`` sequences from ``first_sequence`` with ``each`` pieces per
    sequence, the first at ``offset``.
    """
    left = np.zeros(sequence + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    kinds: list[tuple[int, dict[int, int]]] = []
    if left[sequence]:
        kinds.append((int(left[sequence]), {sequence: 1}))
        left[sequence] = 0
    for _ in range(rounds):
        patterns = filling_patterns(left)
        if not len(patterns):
            break
        used = 0
        for pattern, x in zip(patterns.tolist(), repeat_counts(patterns, left)):
            lengths = Counter(p for p in pattern if p)
            copies = min(int(x), *(int(left[p]) // n for p, n in lengths.items()))
            if copies > 0:
                kinds.append((copies, dict(lengths)))
                for p, n in lengths.items():
                    left[p] -= n * copies
                used += copies
        if not used:
            break
    kinds += best_fit(left)
    rows, ranked, first = [], Counter(), 0
    for copies, lengths in kinds:
        offset = 0
        for length, each in lengths.items():
            rows.append((length, ranked[length], copies, each, first, offset))
            ranked[length] += copies * each
            offset += each * length
        first += copies
    columns = ["length", "from_rank", "copies", "each", "first_sequence", "offset"]
    return pd.DataFrame(rows, columns=columns, dtype="int64").sort_values(["length", "from_rank"], ignore_index=True)


def place(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    Sequences are filled from offset 0 without gaps. Pieces of one length are
    ranked in hash buckets with running totals, so a length that a large share
    of the corpus has is still ranked by many tasks.
    """
    bucket = F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(RANK_BUCKETS)).cast("int")
    pieces = pieces.withColumn("bucket", bucket)
    counts = saved(pieces.groupBy("length", "bucket").count(), "length-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    layout = pieces.sparkSession.sparkContext.broadcast(plan(histogram, sequence))
    running = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "bucket", F.coalesce(F.sum("count").over(running), F.lit(0)).alias("before"))
    inner = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("rank", F.row_number().over(inner) - 1).join(before, ["length", "bucket"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        where = layout.value
        key = where["length"].to_numpy() * (1 << 46) + where["from_rank"].to_numpy()
        for f in frames:
            rank = f.pop("rank").to_numpy()
            row = where.iloc[np.searchsorted(key, f["length"].to_numpy() * (1 << 46) + rank, side="right") - 1]
            nth = rank - row["from_rank"].to_numpy()
            each = row["each"].to_numpy()
            yield f.assign(
                sequence_id=row["first_sequence"].to_numpy() + nth // each,
                offset=row["offset"].to_numpy() + nth % each * f["length"].to_numpy(),
            )

    placed = ranked.select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank")
    )
    return placed.mapInPandas(run, PIECES + ", sequence_id long, offset long")


def pack(docs: DataFrame, tokenizer_json: str, sequence: int = SEQUENCE) -> DataFrame:
    """Pack every document into as few sequences as the plan finds.

    One row per piece: doc_id, piece (from 0), start (tokens of its document
    before it), length, ids_crc32, sequence_id, offset. Repeated rows are packed
    as often as they occur; an empty table gives no rows. Columns other than
    doc_id and text are not looked at.
    """
    return place(saved(cut(docs, tokenizer_json, sequence), "pieces"), sequence)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file."""
    return spark.read.text(path, wholetext=True).first()[0]

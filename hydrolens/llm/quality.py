"""Document quality by gradient-boosted trees over document statistics.

Spark fits the trees on histograms of the statistics of labelled documents.
The fitted trees are then laid out as flat arrays, and a batch of documents
walks down all of them at once in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES, DEPTH, BINS = 20, 4, 64
#: Least score of a document that counts as good.
GOOD = 0.3

_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128),  # lower case and letters beyond ASCII
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b" \t\r\n")),
    np.isin(_BYTES, list(b".,;:'\"()?!-")),
    np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    _BYTES == 33,
    _BYTES == 124,
    _BYTES == 10,
]).astype(float)


def statistics(text: str | None) -> list[float]:
    """Sizes, shares of byte classes, and how much words and lines repeat."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x]
    shares = _CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(1, len(raw))
    return [
        np.log1p(len(raw)), np.log1p(len(words)), np.log1p(len(lines)), *shares.tolist(),
        (len(raw) - len(words)) / max(1, len(words)),
        len(set(words)) / max(1, len(words)), len(set(lines)) / max(1, len(lines)),
        max(map(len, words), default=0), sum(w[:1].isupper() for w in words) / max(1, len(words)),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every row's whole text; null counts as empty."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"doc_id": f["doc_id"], "stats": [statistics(t) for t in f["text"]]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, stats array<double>")


@dataclass
class Trees:
    """All trees in one set of arrays; a leaf leads to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Likelihood of label 1 for each row of statistics."""
        node = np.tile(self.roots, (len(stats), 1))
        row = np.arange(len(stats))[:, None]
        for _ in range(DEPTH):
            down = stats[row, self.feature[node]] <= self.threshold[node]
            node = np.where(down, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * self.value[node].sum(axis=1)))


def flatten(trees: list, weights: list[float]) -> Trees:
    """Lay out Spark's regression trees as arrays, leaf values times tree weight."""
    rows: list[list[float]] = []

    def add(node, weight: float) -> int:
        at = len(rows)
        rows.append([0, 0.0, at, at, 0.0])
        if node.subtreeDepth() == 0:
            rows[at][4] = node.prediction() * weight
        else:
            split = node.split()
            rows[at][:2] = split.featureIndex(), split.threshold()
            rows[at][2:4] = add(node.leftChild(), weight), add(node.rightChild(), weight)
        return at

    roots = [add(tree._call_java("rootNode"), weight) for tree, weight in zip(trees, weights)]
    feature, threshold, left, right, value = map(np.array, zip(*rows)) if rows else [np.zeros(0)] * 5
    return Trees(np.array(roots, int), feature.astype(int), threshold, left.astype(int), right.astype(int), value)


def fit(examples: DataFrame) -> Trees:
    """Trees fitted on all rows of ``examples``: stats and label (0 or 1).

    Rows with a null are left out. Without any row every score will be 0.5.
    """
    rows = examples.dropna(subset=["stats", "label"]).select(
        array_to_vector("stats").alias("features"), F.col("label").cast("double")
    )
    if rows.isEmpty():
        return flatten([], [])
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=0.3, seed=1).fit(rows)
    return flatten(model.trees, model.treeWeights)


def score(rows: DataFrame, trees: Trees) -> DataFrame:
    """``rows`` (with ``stats``) and a ``score`` from 0 to 1, higher for better documents."""
    shared = rows.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def run(stats: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.stack(stats)) if len(stats) else [], dtype=float)

    return rows.withColumn("score", run("stats"))

"""Helpers shared by the operators that run Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from hydrolens.session import prepare, run_dir
from hydrolens.sources.tables import staged

ROWS_PER_BATCH = 1000


def ready(spark: SparkSession) -> SparkSession:
    """Session settings of this package: whole texts travel in small batches,
    so a batch of very long documents still fits in a Python worker."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark


def saved(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back."""
    return staged(df, run_dir(df.sparkSession, name), **options)


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no group of equal ``keys`` is cut in two.

    The rows must arrive sorted by ``keys``. At most one batch and one group
    are held at a time.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        if held and (held[-1][keys].iloc[-1] == frame[keys].iloc[-1]).all():
            held.append(frame)
            continue
        yield pd.concat([*held, frame[~last]], ignore_index=True)
        held = [frame[last]]
    if held:
        yield pd.concat(held, ignore_index=True)

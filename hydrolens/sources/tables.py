"""Stored tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrolens.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema.

    Selecting ``columns`` here keeps the Parquet ``ReadSchema`` narrow; filters
    applied later are pushed into the scan by the optimizer.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def staged(df: DataFrame, path: str, **options) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (a new folder) and read it back.

    Used where later steps read one intermediate result several times (an
    aggregate joined back to its own input): the intermediate, typically a
    narrow projection of parsed JSON, is computed once instead of once per
    branch, and the lineage of what follows starts at the written files.
    ``options`` go to the Parquet writer.
    """
    df.write.mode("errorifexists").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

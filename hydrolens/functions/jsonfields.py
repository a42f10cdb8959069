"""Access to fields of a parsed JSON record held as a VARIANT column.

A VARIANT keeps the difference between a missing key (SQL NULL) and a JSON
``null`` (a variant null), which the loaders treat differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def path(key: str) -> str:
    """JSON path for a top-level key; bracket form handles '/' and spaces."""
    return "$['" + key.replace("'", "\\'") + "']"


# Closes a wrapped text; the parser stops at the end of the first value, so only
# a text that is followed by this mark was read to its end.
END = "end of text"


def with_parsed(df: DataFrame, body: str, name: str) -> DataFrame:
    """Add ``name``: the JSON text of ``body`` as VARIANT, NULL if malformed.

    Text after the value makes it malformed. The parse runs inside a generator,
    so that later filters on fields of the value cannot be pushed beneath it
    and parse the text again for each use.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(f',"{END}"]')))
    df = df.select("*", F.explode(F.array(wrapped)).alias("_wrapped"))
    ended = (F.try_variant_get("_wrapped", "$[1]", "string") == END) & F.try_variant_get(
        "_wrapped", "$[2]", "variant"
    ).isNull()
    return df.withColumn(name, F.when(ended, F.variant_get("_wrapped", "$[0]", "variant"))).drop("_wrapped")


def is_object(body: Column, v: Column) -> Column:
    """Well-formed JSON whose top-level value is an object."""
    return v.isNotNull() & F.regexp_like(body, F.lit("^\\s*\\{"))


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as VARIANT; NULL when the key is missing."""
    return F.variant_get(v, path(key), "variant")


def kind(v: Column, key: str) -> Column:
    """JSON type of the value under ``key``: STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, VOID (a JSON null), OBJECT<...>, ARRAY<...>; NULL if missing."""
    return F.schema_of_variant(field(v, key))


def present(v: Column, key: str) -> Column:
    return field(v, key).isNotNull()


def is_text(v: Column, key: str) -> Column:
    return kind(v, key) == "STRING"


def is_number(v: Column, key: str) -> Column:
    k = kind(v, key)
    return k.isin(*NUMBER_TYPES) | k.startswith("DECIMAL")



def text(v: Column, key: str) -> Column:
    """String value, or NULL when missing, JSON null or not a string."""
    return F.when(is_text(v, key), F.variant_get(v, path(key), "string"))


def as_text(v: Column, key: str) -> Column:
    """Any scalar rendered as text (numbers as their digits); NULL when missing or null."""
    return F.try_variant_get(v, path(key), "string")

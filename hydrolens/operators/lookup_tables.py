"""Small fixed lookup tables: size-checked broadcasts and sheet clean-up.

Lookup sheets and district outlines are maintained by hand and stay at a few
dozen rows whatever the size of the metering data. They are broadcast only
after their row count has been checked against a bound; a larger table is
left to the planner's ordinary shuffle joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions.text import strip, zone_key

# Largest lookup table that is broadcast without asking the planner.
BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else return it unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _sheet_order(df: DataFrame) -> Window:
    # The sheets are fixed-size lookups (tens of rows), so one ordered frame
    # over the whole sheet is the honest way to carry values down its rows.
    return Window.orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def forward_fill(df: DataFrame, col: str) -> DataFrame:
    """Carry the last non-null ``col`` down the rows in ``row_no`` order."""
    return df.withColumn(col, F.last(col, ignorenulls=True).over(_sheet_order(df)))


def clean_category_sheet(sheet: DataFrame) -> DataFrame:
    """Category code to description, descriptions filled down; rows without a
    category or a description are dropped."""
    filled = forward_fill(sheet, "description")
    return (
        filled.filter(F.col("category").isNotNull() & F.col("description").isNotNull())
        .select("row_no", "category", "description")
    )


def forward_fill_areas(sheet: DataFrame) -> DataFrame:
    """Borough, district number and zone key per sheet row, boroughs filled
    down; rows without zone or district are dropped."""
    filled = forward_fill(sheet, "borough")
    return (
        filled.filter(F.col("zone").isNotNull() & F.col("district").isNotNull())
        .select(
            "row_no", "borough",
            strip(F.col("district")).try_cast("int").alias("district_no"),
            zone_key(F.col("zone")).alias("zone"),
        )
    )


def district_for_zone(contracts: DataFrame, areas: DataFrame) -> DataFrame:
    """Each contract's zone key mapped to the district of the first sheet row
    listing it (smallest row_no, not the alphabetically first district)."""
    rows = (
        areas.filter(F.col("zone").isNotNull() & F.col("district").isNotNull())
        .select(
            "row_no", zone_key(F.col("zone")).alias("zone_key"),
            strip(F.col("district")).try_cast("int").alias("n"),
        )
        .filter(F.col("n").isNotNull())
    )
    first = rows.groupBy("zone_key").agg(F.min_by(F.concat(F.lit("D"), F.col("n").cast("string")), "row_no").alias("district"))
    keyed = contracts.select("contract_id", zone_key(F.col("zone")).alias("zone_key"))
    return keyed.join(bounded_broadcast(first), "zone_key", "inner").select("contract_id", "zone_key", "district")


def attach_borough(contracts: DataFrame, areas: DataFrame) -> DataFrame:
    """Borough of the first sheet row matching (district number, zone key).

    The contract's district loses any leading 'D' characters before it is
    read as a number; a district that is not a number matches nothing.
    """
    sheet = forward_fill_areas(areas).filter(F.col("district_no").isNotNull())
    first = sheet.groupBy("district_no", F.col("zone").alias("zone_key")).agg(
        F.min_by("borough", "row_no").alias("borough")
    )
    keyed = contracts.select(
        "contract_id",
        F.regexp_replace(strip(F.col("district")), "^D+", "").try_cast("int").alias("district_no"),
        zone_key(F.col("zone")).alias("zone_key"),
    ).filter(F.col("district_no").isNotNull())
    return keyed.join(bounded_broadcast(first), ["district_no", "zone_key"], "inner").select(
        "contract_id", "district_no", "zone_key", "borough"
    )


def clean_lookup(sheet: DataFrame, first_row: int, last_row: int, columns: dict[str, str],
                 required: list[str] | None = None) -> DataFrame:
    """A lookup from a sheet: rows ``first_row``..``last_row`` (by ``row_no``),
    the sheet ``columns`` renamed as given, rows missing a ``required`` value dropped."""
    picked = sheet.filter(F.col("row_no").between(first_row, last_row)).select(
        "row_no", *[F.col(src).alias(dst) for src, dst in columns.items()]
    )
    return picked.dropna(subset=required or list(columns.values()))

"""Charges: parsing, formatting and the linear tariff."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHARGE = "decimal(12,2)"
# Charge text as delivered: a dollar sign followed by a decimal amount.
CHARGE_TEXT_SHAPE = "^\\$[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"

# Default tariff: the charge runs linearly from LOW at C_MIN to HIGH at C_MAX.
TARIFF_LOW = "16.74"
TARIFF_HIGH = "145.98"
TARIFF_C_MIN = 0
TARIFF_C_MAX = 1300


def charge_from_text(s: Column) -> Column:
    """``$26.68`` to DECIMAL(12,2); NULL when not a dollar amount."""
    return F.when(
        F.regexp_like(s, F.lit(CHARGE_TEXT_SHAPE)),
        F.substring(s, 2, 1 << 30).try_cast(CHARGE),
    )


def money_text(amount: Column) -> Column:
    """``$`` and the amount with two decimals and no grouping; NULL reads as $0.00."""
    return F.concat(F.lit("$"), F.coalesce(amount.cast(CHARGE), F.lit(0).cast(CHARGE)).cast("string"))


def tariff(consumption: Column, lo: str = TARIFF_LOW, hi: str = TARIFF_HIGH,
           c_min: int = TARIFF_C_MIN, c_max: int = TARIFF_C_MAX) -> Column:
    """Linear charge for a consumption, in exact decimal arithmetic.

    ``lo + (c - c_min) / (c_max - c_min) * (hi - lo)``, rounded half up to
    cents, then clamped to ``[lo, hi]``. NULL consumption gives NULL.
    """
    lo_d = F.lit(lo).cast(CHARGE)
    hi_d = F.lit(hi).cast(CHARGE)
    c = consumption.cast("decimal(12,0)")
    raw = lo_d + (c - F.lit(c_min)) * (hi_d - lo_d) / F.lit(c_max - c_min).cast("decimal(12,0)")
    rounded = F.round(raw, 2)
    clamped = F.least(F.greatest(rounded, lo_d), hi_d).cast(CHARGE)
    return F.when(consumption.isNotNull(), clamped)

"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when trimming, matching the set that
# Python's str.strip() removes: ASCII controls 9-13 and 28-31, space, NEL,
# no-break space and the Unicode space separators.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
# The same characters one by one.
WHITESPACE = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]))


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included).

    Without its second argument, ``trim`` only removes the space character,
    which would leave a status such as ``" Manual\\t"`` unmatched. A pattern
    would do the same, but many times slower.
    """
    return F.trim(c, F.lit(WHITESPACE))


def title_runs(c: Column) -> Column:
    """Title-case every run of letters: first letter upper, the rest lower.

    ``semi-industrial`` becomes ``Semi-Industrial`` (``initcap`` alone would
    only capitalise after spaces).
    """
    parts = F.regexp_extract_all(F.lower(c), F.lit("(\\p{L}+|[^\\p{L}]+)"), 1)
    return F.array_join(
        F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )


def category_label(desc: Column, empty: str) -> Column:
    """Normalised category description: stripped and title-cased per letter run.

    Null or empty after stripping becomes ``empty``.
    """
    s = strip(desc)
    return F.when(s.isNull() | (s == ""), F.lit(empty)).otherwise(title_runs(s))


def blank_to(c: Column, default: str) -> Column:
    """``default`` when the value is null or the empty string."""
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def zone_key(c: Column) -> Column:
    """Zone lookup key: stripped and upper-cased."""
    return F.upper(strip(c))

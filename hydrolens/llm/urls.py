"""Allow and block rules for URLs by a sort-merge range join.

A host is written with its labels reversed (``www.example.com`` becomes
``com.example.www.``), so a rule's host and all its subdomains are one interval
in sorted order. Rules and URLs are sorted together and swept once: a rule goes
on a stack when its interval begins and comes off when it ends, so the stack
holds just the nested rules that can apply.

The sorted order is cut into ranges at sampled URLs. Every rule is put into
each range that its interval touches, so ranges are swept independently, and
one host with very many URLs is spread over several ranges.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path)
Rule = tuple[str, str, str]
DEFAULT = "allow"
#: URLs sampled to choose the cuts; they decide how even the ranges are, not the result.
SAMPLE = 10_000
LAST = "\U0010ffff"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def reversed_host(host: str) -> str:
    return "".join(label + "." for label in reversed(host.split(".")))


def sweep(rows: Iterator[tuple[str, str]], rules: list[Rule]) -> Iterator[tuple[str | None, str]]:
    """Rule and verdict for (reversed host, path) pairs that arrive sorted by host."""
    begin = sorted((reversed_host(host), host, path, verdict) for verdict, host, path in rules)
    stack: list[tuple[str, str, str, str]] = []
    at = 0
    for key, path in rows:
        while at < len(begin) and begin[at][0] <= key:
            while stack and not begin[at][0].startswith(stack[-1][0]):
                stack.pop()
            stack.append(begin[at])
            at += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        fits = [r for r in stack if path.startswith(r[2])]
        best = max(fits, key=lambda r: (len(r[1]) + len(r[2]), len(r[1])), default=None)
        yield (None, DEFAULT) if best is None else (best[1] + best[2], best[3])


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, host, path, rule and verdict for every row of ``pages``.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's; the longest rule wins, then the one with the longer host. Without a
    rule, ``rule`` is null and the URL is allowed. Null URLs, and those without
    ``://``, have an empty host and path. Repeated rows are judged each.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.reverse(F.split("host", r"\."))
    keyed = parts.withColumn("key", F.concat(F.array_join(labels, "."), F.lit(".")))
    order = F.concat("key", F.lit(" "), "path", F.lit(" "), F.hex(F.xxhash64("page_id")))
    keyed = keyed.withColumn("place", order)

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted(r["place"] for r in keyed.select("place").orderBy(F.xxhash64("place")).limit(SAMPLE).collect())
    cuts = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []
    touching: list[list[Rule]] = [[] for _ in range(len(cuts) + 1)]
    for rule in rules:
        first = reversed_host(rule[1])
        for i in range(bisect_right(cuts, first), bisect_right(cuts, first + LAST) + 1):
            touching[i].append(rule)
    shared = spark.sparkContext.broadcast((cuts, touching))

    @F.pandas_udf("int")
    def range_of(places: pd.Series) -> pd.Series:
        cuts = shared.value[0]
        return places.map(lambda p: bisect_right(cuts, p)).astype("int32")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for number, part in f.groupby("range", sort=False):
                found = list(sweep(zip(part["key"], part["path"]), shared.value[1][number]))
                rule, verdict = zip(*found)
                yield part[["page_id", "host", "path"]].assign(rule=rule, verdict=verdict)

    return (
        keyed.withColumn("range", range_of("place")).repartition("range").sortWithinPartitions("range", "key")
        .drop("place").mapInPandas(run, "page_id long, host string, path string, rule string, verdict string")
    )

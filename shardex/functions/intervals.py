"""Range requests as equality joins: values and ranges meet through numbered buckets.

A join on ``value between lo and hi`` alone compares every value with every request.  Here the ends
of the requested ranges cut the number line into buckets; a value belongs to one bucket and a range
to the buckets it touches, so only those pairs meet and the exact condition decides among them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CUTS = 63


def range_cuts(requests: DataFrame, ends: Sequence[str], max_cuts: int = MAX_CUTS) -> list:
    """At most ``max_cuts`` ascending cut points: evenly spaced ranks among the given range ends.

    Only this short list reaches the driver.  With fewer distinct ends than cuts, every range
    starts and stops at a bucket's edge.
    """
    shares = [(i + 1) / (max_cuts + 1) for i in range(max_cuts)]
    values = requests.select(F.explode(F.array_compact(F.array(*ends))).alias("v")).distinct()
    found = values.agg(F.percentile_approx("v", shares, 10_000).alias("cuts")).first()["cuts"]
    return sorted({v for v in found or [] if v == v})  # NaN has no place in the order


def bucket_of(value: Column, cuts: list) -> Column:
    """How many cuts are at or below the value, found by halving the list; null stays null."""
    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value < F.lit(cuts[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))

    return F.when(value.isNotNull(), search(0, len(cuts)))


def buckets_between(lo: Column, hi: Column, cuts: list) -> Column:
    """Every bucket that a range touches; a null end is open, a reversed range touches none."""
    first = F.coalesce(bucket_of(lo, cuts), F.lit(0))
    last = F.coalesce(bucket_of(hi, cuts), F.lit(len(cuts)))
    return F.when(first <= last, F.sequence(first, last))

"""Exact quantiles with linear interpolation, found by distributed selection.

Quantile q of n values sits at position (n-1)*q, between the values of ranks floor and
ceil, as pandas and numpy interpolate. To find them, each distinct value is counted once
(map-side combined). A column with many distinct values is cut into value ranges of about
equal size; counting the rows of each range tells which ones hold a wanted rank, and
all others are dropped. This repeats until the ranges left are small. Only these are
sorted, one range to a task, so no pass ever sorts a whole column.

The ranges come from an approximate sketch in bounded memory. It only balances the
work: the answer is exact whatever it returns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import stored

#: Value ranges that a range is cut into, and distinct values that need no further cut.
DEFAULT_BUCKETS = 64
SORTED_VALUES = 100_000


def _wanted_ranks(probs: Sequence[float]):
    """The ranks next to each quantile's position, for the count n."""
    positions = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    return F.array(*[f(position) for position in positions for f in (F.floor, F.ceil)])


def _narrowed(rows: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], buckets: int) -> DataFrame:
    """Cut every range (__range, with __off rows below it) and keep the pieces that hold a wanted rank."""
    part = [*keys, "__range"]
    splits = [i / buckets for i in range(1, buckets)]
    bounds = rows.groupBy(*part).agg(F.array_distinct(F.percentile_approx(value, splits, 10 * buckets)).alias("__bounds"))
    # At most `buckets` numbers for each range, and a few ranges for each column.
    placed = rows.join(F.broadcast(bounds), part)
    piece = F.size(F.filter("__bounds", lambda bound: bound < F.col(value)))
    placed = placed.withColumn("__piece", piece).drop("__bounds")
    counts = placed.groupBy(*part, "__off", "n", "__piece").agg(F.sum("__c").alias("__rows"))
    before = Window.partitionBy(*part).orderBy("__piece")
    start = F.col("__off") + F.sum("__rows").over(before) - F.col("__rows")
    counts = counts.withColumn("__start", start)
    held = F.exists(_wanted_ranks(probs), lambda rank: (F.col("__start") <= rank) & (rank < F.col("__start") + F.col("__rows")))
    kept = counts.where(held).select(*part, "__piece", "__start")
    found = placed.drop("__off").join(F.broadcast(kept), [*part, "__piece"])
    name = F.concat_ws(".", "__range", "__piece")
    return found.select(*keys, value, "__c", "n", name.alias("__range"), F.col("__start").alias("__off"))


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    buckets: int = DEFAULT_BUCKETS,
    sorted_values: int = SORTED_VALUES,
) -> DataFrame:
    """Per key: n and, for each prob i, the neighbouring values q{i}_lo, q{i}_hi and weight q{i}_frac.

    ``values`` holds one row per non-null value. Interpolate as lo + (hi - lo) * frac.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    return exact_quantiles_counted(stored(counts, "value-counts"), keys, value, probs, buckets, sorted_values)


def exact_quantiles_counted(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    buckets: int = DEFAULT_BUCKETS,
    sorted_values: int = SORTED_VALUES,
) -> DataFrame:
    """exact_quantiles for values already counted (one row per key and distinct value, count __c)."""
    totals = counts.groupBy(*keys).agg(F.sum("__c").alias("n"))
    rows = counts.join(F.broadcast(totals), list(keys)).withColumns({"__range": F.lit(""), "__off": F.lit(0).cast("bigint")})
    before = None
    while True:
        most = rows.groupBy(*keys, "__range").count().agg(F.max("count")).first()[0] or 0
        if most <= sorted_values or most == before:  # the second: a sketch too coarse to cut any further
            break
        before = most
        rows = stored(_narrowed(rows, keys, value, probs, max(buckets, 2)), "value-ranges")
    within = Window.partitionBy(*keys, "__range").orderBy(value)
    end = F.col("__off") + F.sum("__c").over(within)
    ranked = rows.withColumn("__end", end).withColumn("__start", F.col("__end") - F.col("__c"))
    return quantiles_of_ranked(ranked, keys, value, probs)


def quantiles_of_ranked(ranked: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    aggs = [F.first("n").alias("n")]
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((F.col("__start") <= lo) & (lo < F.col("__end")), F.col(value))).alias(f"q{i}_lo"))
        aggs.append(F.max(F.when((F.col("__start") <= hi) & (hi < F.col("__end")), F.col(value))).alias(f"q{i}_hi"))
        aggs.append(F.first(pos - lo).alias(f"q{i}_frac"))
    return ranked.groupBy(*keys).agg(*aggs)


def interpolate(lo, hi, frac):
    """Linear interpolation between neighbouring order statistics."""
    return lo + (hi - lo) * frac

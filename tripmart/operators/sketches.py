"""Approximate summaries with memory bounded independently of the data size.

* quartiles from ``percentile_approx`` sketches (rank error at most count / accuracy);
* distinct counts from HyperLogLog++ (``approx_count_distinct``);
* heavy hitters: a frequent-items pass with bounded counters proposes candidates,
  and one filtered count measures just those candidates exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.profiling import NUMERIC_TYPES, wide_stats

# Quartile rank error at most count / QUARTILE_ACCURACY (0.5%, half the 1% allowed).
QUARTILE_ACCURACY = 200
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_profile_numeric(tables: Mapping[str, DataFrame], accuracy: int = QUARTILE_ACCURACY) -> DataFrame:
    """Exact count, mean, deviation and extremes; sketch quartiles; one pass per table."""

    def stats(c):
        d = c.cast("double")
        q = F.percentile_approx(d, [0.25, 0.5, 0.75], accuracy)
        return [
            ("count", F.count(d)),
            ("mean", F.avg(d)),
            ("std", F.stddev_samp(d)),
            ("min", F.min(d)),
            ("q", q),
            ("max", F.max(d)),
        ]

    base = wide_stats(tables, NUMERIC_TYPES, stats)
    return base.select(
        "table_name",
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        "max",
    )


def approx_distinct_counts(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null values of every column.

    Each value is hashed (xxhash64) into a long (column, hash) form, and one
    HyperLogLog++ sketch per column is built by a grouped aggregation: the sketch
    buffers stay small and are merged map-side, instead of one very wide buffer
    row holding every column's sketch.
    """
    structs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)  # -0.0 and 0.0 are one value
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.when(c.isNotNull(), F.xxhash64(c)).alias("h"),
            )
        )
    long = df.select(F.inline(F.array(*structs)))
    sketched = long.groupBy("column_name").agg(F.approx_count_distinct("h", rsd).cast("double").alias("approx_distinct"))
    # The column list comes from the schema; it keeps all-NULL columns, whose count is 0.
    names = df.sparkSession.createDataFrame([(f.name,) for f in df.schema.fields], "column_name string")
    return F.broadcast(names).join(sketched, "column_name", "left").select(
        "column_name", F.coalesce(F.col("approx_distinct"), F.lit(0.0)).alias("approx_distinct")
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Values holding at least min_share of the rows, with their counts.

    Pass 1 (``freqItems``, counters bounded by 1 / support) proposes every value
    above ``support``; pass 2 counts only those candidates, so the counts are
    exact. The candidate list holds at most 1 / support values and is broadcast.
    """
    candidates = df.stat.freqItems([column], support).select(F.explode(F.col(f"{column}_freqItems")).alias(column))
    total = df.agg(F.count(F.lit(1)).alias("__n"))
    counts = (
        df.join(F.broadcast(candidates), column, "left_semi")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    return (
        counts.join(F.broadcast(total), how="inner")
        .where(F.col("__c") >= F.lit(min_share) * F.col("__n"))
        .select(column, F.col("__c").cast("double").alias("approx_trip_count"))
    )




"""Duplicate handling keyed by the trip key, with NULL key parts equal to each other.

The survivor of a key is the row that sorts first on a fixed column list
(ascending, NULLs last), so the result never depends on row order or partitioning.
Only rows with a repeated key are sorted and shuffled. There ``row_number() == 1`` lets
Spark insert a WindowGroupLimit before the shuffle, so each map task sends at most one
row per key: a key repeated in a third of all rows is reduced map-side and does not
land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.repeats import split_repeated


def _ordering(order: Sequence[str]):
    return [F.col(c).asc_nulls_last() for c in order]


# Row numbers of identical copies are generated in chunks of this size, one chunk per row.
NUMBERING_CHUNK = 100_000


def rank_duplicates(df: DataFrame, key: Sequence[str], order: Sequence[str], name: str = "row_num") -> DataFrame:
    """Number rows 1, 2, ... within each key in the fixed order; identical copies take consecutive numbers.

    Identical rows are counted first (map-side combined), so a key repeated in a
    third of all rows reaches the window as one row per distinct copy. Each
    distinct row then owns the number range (end - copies, end]; the range is cut
    into chunks that are spread over tasks before the numbers are generated.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*key).orderBy(*_ordering(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = counted.withColumn("__end", F.sum("__n").over(w))
    first = F.col("__end") - F.col("__n") + 1
    chunk = F.lit(NUMBERING_CHUNK)
    chunks = ranged.select(
        *cols,
        "__end",
        F.explode(F.sequence(first, F.col("__end"), chunk)).alias("__from"),
    ).withColumn("__to", F.least(F.col("__from") + chunk - 1, F.col("__end")))
    spread = chunks.repartition(F.xxhash64(*cols, "__from"))
    numbered = spread.select(*cols, F.explode(F.sequence("__from", "__to")).alias(name))
    return numbered.withColumn(name, F.col(name).cast("int"))


def deduplicate(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row per key: the first in the fixed order.

    Rows whose key occurs once stay where they are. The choice among the others is
    written as ``row_number() == 1`` so that Spark keeps only the first row per key
    in each map task before the shuffle (WindowGroupLimit).
    """
    single, repeated = split_repeated(df, key)
    if repeated is None:
        return single
    helper = "__row_num"
    w = Window.partitionBy(*key).orderBy(*_ordering(order))
    return single.unionByName(repeated.withColumn(helper, F.row_number().over(w)).where(F.col(helper) == 1).drop(helper))


def duplicate_groups(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows, with the copy count and the number of distinct full rows.

    Two aggregations: distinct full rows first (map-side combined, so a hot key
    with many identical copies shrinks before its shuffle), then per key.
    """
    rest = [c for c in columns if c not in key]
    rows = df.groupBy(*key, *rest).agg(F.count(F.lit(1)).alias("__n"))
    per_key = rows.groupBy(*key).agg(
        F.sum("__n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_key.where(F.col("copies") > 1)

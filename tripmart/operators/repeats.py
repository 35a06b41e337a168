"""Telling rows with a repeated key from the others, without moving whole rows.

Only an 8-byte hash of each key is shuffled. The few hashes that occur more than once are
then sent to every task, which sorts its rows by them. So work that concerns
repeated keys leaves all other rows where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import stored

# Repeated hashes are broadcast in lists of about this many; 4 bytes of each are enough there.
HASHES_PER_LIST = 32
# With more repeated hashes than this, all rows count as possibly repeated.
MAX_BROADCAST_HASHES = 20_000_000


def split_repeated(df: DataFrame, key: Sequence[str], max_hashes: int = MAX_BROADCAST_HASHES) -> tuple[DataFrame, DataFrame | None]:
    """The rows of df in two parts: those whose key no other row has, and all others.

    NULL key parts equal each other. A few single rows may be among the others, as different keys
    can share a hash, but rows with equal keys are always there together. The others are
    None if no hash is repeated. Hashing runs at once and reads df, which must give the same rows each time.
    """
    hashed = F.xxhash64(*key)
    counts = df.select(hashed.alias("hash")).repartition("hash").groupBy("hash").count()
    repeated = stored(counts.where("count > 1").select("hash"), "repeated-keys")
    found = repeated.count()
    if not found:
        return df, None
    if found > max_hashes:
        return df.where("false"), df
    place = lambda h: F.pmod(h, F.lit(found // HASHES_PER_LIST + 1))
    short = lambda h: F.shiftright(h, 32).cast("int")
    lists = repeated.groupBy(place(F.col("hash")).alias("__place")).agg(F.collect_list(short(F.col("hash"))).alias("__hashes"))
    marked = df.withColumn("__hash", hashed).withColumn("__place", place(F.col("__hash"))).join(F.broadcast(lists), "__place", "left")
    among = F.coalesce(F.array_contains("__hashes", short(F.col("__hash"))), F.lit(False))
    return marked.where(~among).select(*df.columns), marked.where(among).select(*df.columns)

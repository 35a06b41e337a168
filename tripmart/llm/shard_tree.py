"""Sharding by a hierarchical weighted hash tree.

Shards hang in racks, racks in regions, and a node weighs as much as the shards
below it. A key descends from the root: at each level every child draws a number
from a hash of the key and the child's name, scaled by the child's weight, and
the best draw wins. Keys thus spread in proportion to the weights, nothing is
stored per key, and a change of weight moves keys only into or out of the
subtree whose weight changed.

Shards are numbered so that each rack, and then each region, is filled before
the next is opened. A shard that opens a region takes keys only into itself;
one that is added to an existing region also lets keys move inside that region.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Topology:
    """How many shards a rack and how many racks a region holds."""

    shards_per_rack: int = 5
    racks_per_region: int = 2

    def tree(self, weights: list[float]) -> dict[int, dict[int, dict[int, float]]]:
        """Region -> rack -> shard -> weight, for shards numbered from 0."""
        out: dict[int, dict[int, dict[int, float]]] = {}
        for shard, weight in enumerate(weights):
            rack = shard // self.shards_per_rack
            out.setdefault(rack // self.racks_per_region, {}).setdefault(rack, {})[shard] = weight
        return out


def _winner(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The child with the best weighted draw: the smallest -ln(uniform) / weight."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    draws = []
    for child, weight in sorted(weights.items()):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{level} {child}"), key), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("draw"), F.lit(child).alias("child")))
    return F.least(*draws)["child"]


def place(key: Column, weights: list[float], topology: Topology = Topology()) -> Column:
    """The shard of a key, given each shard's weight; a weight of 0 takes nothing."""
    tree = topology.tree(weights)
    used = {
        region: {rack: {s: w for s, w in shards.items() if w > 0} for rack, shards in racks.items() if any(shards.values())}
        for region, racks in tree.items()
        if any(w for shards in racks.values() for w in shards.values())
    }
    if not used:
        raise ValueError("no shard has a weight above 0")
    rack_weight = {rack: sum(shards.values()) for racks in used.values() for rack, shards in racks.items()}
    region = _winner(key, "region", {r: sum(rack_weight[k] for k in racks) for r, racks in used.items()})

    def pick(at: Column, options: dict[int, Column]) -> Column:
        return F.coalesce(*(F.when(at == k, v) for k, v in options.items()))

    def in_region(racks: dict[int, dict[int, float]]) -> Column:
        rack = _winner(key, "rack", {k: rack_weight[k] for k in racks})
        return pick(rack, {k: _winner(key, "shard", shards) for k, shards in racks.items()})

    return pick(region, {r: in_region(racks) for r, racks in used.items()}).cast("int")


def number_in_shards(rows: DataFrame, shard_column: str, order: list[str], least_group: int = 200) -> DataFrame:
    """Add `slot`, numbering the rows of each shard from 0 without gaps.

    A shard's rows are split by a hash of the ordering columns into groups, which are
    counted, then numbered apart, so no task sorts a whole shard. A shard of n rows
    has about as many groups as a group has rows, the square root of n, but a group
    has at least `least_group` rows. Numbers depend on the rows alone, not on how
    they are stored.
    """
    per_shard = rows.count() / max(rows.select(shard_column).distinct().count(), 1)
    groups = max(1, int(per_shard / max(least_group, per_shard**0.5)))
    cut = rows.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)).cast("int"))
    counts = cut.groupBy(shard_column, "_group").agg(F.count("*").alias("_n"))
    before = F.expr(f"sum(_n) OVER (PARTITION BY {shard_column} ORDER BY _group) - _n")
    earlier = counts.withColumn("_before", before).drop("_n")
    by = ", ".join(order)
    numbered = cut.withColumn("_row", F.expr(f"row_number() OVER (PARTITION BY {shard_column}, _group ORDER BY {by})"))
    slot = (F.col("_before") + F.col("_row") - 1).cast("long")
    return numbered.join(earlier, [shard_column, "_group"]).withColumn("slot", slot).drop("_group", "_before", "_row")


def shard_documents(
    docs: DataFrame,
    weights: list[float],
    topology: Topology = Topology(),
    id_column: str = "doc_id",
    text_column: str = "text",
    overhead: int = 16,
) -> DataFrame:
    """One row per document: id, size, text_crc32, shard, slot, and grown_shard.

    The id and the weights alone decide the shard; grown_shard is the one it would
    get if another shard of average weight were added. size is the text's UTF-8
    length plus `overhead` bytes for the record. A NULL text counts as empty; rows
    with equal ids share a shard, and a NULL id is a key like any other.
    """
    text = F.coalesce(text_column, F.lit(""))
    key = F.coalesce(F.col("id").cast("string"), F.lit("null"))
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
    )
    average = sum(weights) / len(weights)
    placed = rows.withColumn("shard", place(key, weights, topology)).withColumn(
        "grown_shard", place(key, [*weights, average], topology)
    )
    return number_in_shards(placed, "shard", ["id", "text_crc32", "size"]).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot", "grown_shard"
    )

"""A Merkle tree over the rows of a dataset, with a proof for each row.

A row's place among the leaves of its group is its rank by id. Ranks come from compressed
bitmaps: 64 neighbouring ids share a word of bits, words without ids don't exist,
and a directory holds the number of rows before each word. So a rank is a
lookup and a count of bits, and the rows themselves are never sorted.

The tree is then reduced in blocks: 1024 neighbouring slots form an array, which one
expression turns into ten levels of hashes. The blocks' top nodes are the slots of the next pass.
Proofs come down the same way, block by block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.dedup import rank_duplicates
from tripmart.session import ScratchTables

#: Levels of the tree that a block reduces, and rows of a part's directory that are added up in one task.
BLOCK_LEVELS = 10
DIRECTORY_ROWS = 5000


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: each as its byte length, ':' and text, or '-' for NULL, so no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts])


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def _running_starts(counts: DataFrame, scratch: ScratchTables, name: str, directory_rows: int) -> DataFrame:
    """(part, key, n) with start: the rows of the part under smaller keys.

    Keys are added up in runs of 1024, and these in turn, until each part has few.
    """
    within = Window.partitionBy("part").orderBy("key")
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    most = counts.groupBy("part").count().agg(F.max("count")).first()[0]
    if (most or 0) <= directory_rows:
        return counts.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    parents = counts.groupBy("part", F.shiftright("key", 10).alias("key")).agg(F.sum("n").alias("n"))
    parents = _running_starts(scratch.store(parents, name), scratch, f"{name}-up", directory_rows)
    near = Window.partitionBy("part", "run").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.withColumn("run", F.shiftright("key", 10)).withColumn("inside", F.coalesce(F.sum("n").over(near), F.lit(0)))
    parents = parents.select("part", F.col("key").alias("run"), "start")
    return inside.join(parents, ["part", "run"]).select(*counts.columns, (F.col("start") + F.col("inside")).alias("start"))


def _with_slots(leaves: DataFrame, scratch: ScratchTables, directory_rows: int) -> tuple[DataFrame, DataFrame]:
    """Leaves (part, id, node, row) with their slot in their part, and the number n of leaves by part.

    Rows of words in which an id repeats are numbered by id and leaf; all others find their slot by counting bits.
    """
    # Arithmetic shifts keep the order of negative ids. NULL gets a word of its own before all others.
    word = F.coalesce(F.shiftright("id", 6), F.lit(-(1 << 58)))
    bit = F.coalesce(F.col("id").bitwiseAND(F.lit(63)), F.lit(0)).cast("int")
    placed = leaves.withColumns({"key": word, "bit": bit})
    own_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    words = placed.groupBy("part", "key").agg(F.bit_or(own_bit).alias("bits"), F.count("*").alias("n"))
    words = scratch.store(words, "words")
    crowded = F.col("n") > F.bit_count("bits")
    directory = _running_starts(words, scratch, "directory", directory_rows)
    found = placed.join(directory.withColumn("crowded", crowded).drop("n"), ["part", "key"])
    lower_bits = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("bit")))
    slot = F.col("start") + F.bit_count(F.col("bits").bitwiseAND(lower_bits))
    slots = found.where("NOT crowded").select("part", slot.alias("slot"), "node", "row")
    if not words.where(crowded).isEmpty():
        numbered = rank_duplicates(found.where("crowded"), ["part", "key"], ["bit", "node", "row"], "number")
        slots = slots.unionByName(numbered.select("part", (F.col("start") + F.col("number") - 1).alias("slot"), "node", "row"))
    return slots, words.groupBy("part").agg(F.sum("n").alias("n"))


def _tree(nodes: Column, levels: Column) -> Column:
    """The nodes and the levels above them; each node is the hash of two neighbours, or of a last single one."""

    def up(tree: Column, _: Column) -> Column:
        below = F.element_at(tree, -1)
        pairs = F.sequence(F.lit(1), F.size(below), F.lit(2))
        above = F.transform(pairs, lambda k: digest(F.get(below, k - 1), F.coalesce(F.get(below, k), F.lit(""))))
        return F.concat(tree, F.array(above))

    steps = F.slice(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.lit(1), levels)
    return F.aggregate(steps, F.array(nodes), up)


def _path(tree: Column, at: Column) -> Column:
    """The neighbours that node `at` of the lowest level is hashed with, upwards; '' where there is none."""

    def step(nodes: Column, level: Column) -> Column:
        k = F.call_function("shiftright", at, level)
        odd = k % 2 == 1
        left = F.when(odd, F.get(nodes, k - 1)).otherwise("")
        right = F.when(odd, "").otherwise(F.coalesce(F.get(nodes, k + 1), F.lit("")))
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(F.slice(tree, F.lit(1), F.size(tree) - 1), step)


def _reduce(nodes: DataFrame, sizes: DataFrame, scratch: ScratchTables, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Hash the nodes (part, slot, node, row) of each part down to one; sizes has their number n by part.

    Returns the blocks of each pass, with the tree over each block, and the last node, top, of each part.
    """
    passes, tops = [], None
    while True:
        levels = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
        blocks = F.shiftright(F.col("n") + (1 << BLOCK_LEVELS) - 1, BLOCK_LEVELS)
        sizes = sizes.select("part", levels.alias("levels"), blocks.alias("n"))
        slots = F.sort_array(F.collect_list(F.struct("slot", "node", "row"))).alias("slots")
        grouped = nodes.groupBy("part", F.shiftright("slot", BLOCK_LEVELS).alias("block")).agg(slots).join(sizes, "part")
        tree = _tree(F.col("slots.node"), F.least("levels", F.lit(BLOCK_LEVELS)))
        # Stored, so that the hashes of a block are computed once and not again for each of its slots.
        done = scratch.store(grouped.select("part", "block", "n", "slots", tree.alias("tree")), f"{name}-{len(passes)}")
        passes.append(done)
        top = F.get(F.element_at("tree", -1), F.lit(0))
        last = done.where("n = 1").select("part", top.alias("top"))
        tops = last if tops is None else tops.unionByName(last)
        sizes = sizes.where("n > 1").select("part", "n")
        if sizes.isEmpty():
            return passes, tops
        nodes = done.where("n > 1").select("part", F.col("block").alias("slot"), top.alias("node"), F.lit(None).cast("string").alias("row"))


def _paths(passes: list[DataFrame]) -> DataFrame:
    """(part, slot, node, row) of the first pass with path, all neighbours on the way up."""
    path = F.transform("slots", lambda s, k: F.struct(s["slot"], s["node"], s["row"], _path(F.col("tree"), k).alias("path")))
    rows = passes[-1].select("part", F.inline(path))
    for blocks in reversed(passes[:-1]):
        above = rows.select("part", F.col("slot").alias("block"), F.col("path").alias("above"))
        rows = blocks.join(above, ["part", "block"], "left").select("part", "above", F.inline(path))
        way_up = F.concat("path", F.coalesce("above", F.slice("path", 1, 0)))
        rows = rows.select("part", "slot", "node", "row", way_up.alias("path"))
    return rows


def merkle_manifest(
    rows: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_column: str = "doc_id",
    group_column: str = "lang",
    carry: dict[str, Column] | None = None,
    directory_rows: int = DIRECTORY_ROWS,
) -> DataFrame:
    """One row for each input row: id, leaf, subroot, root and path, and the columns in `carry`,
    which are computed from the row.

    leaf is the digest of the row's `columns`. The leaves of a group, ordered by an integer id, are
    hashed in pairs, level by level, until one node remains: the subroot. The groups'
    subroots, ordered by group in bytes with NULL first, lead to the root in the same way.
    path has the neighbours on a row's way to the root, for `fold`. A node left over at the
    end of a level is hashed alone; a single leaf is its group's subroot.

    NULL ids come first in their group; rows that share an id follow each other by leaf,
    and identical rows each have a leaf. Other columns are ignored. An empty table gives no rows.
    Groups may be few or many, but their subroots (not their rows) are ordered in one task.
    """
    scratch = ScratchTables(rows.sparkSession, "manifest")
    # A group's name starts with '=', so that NULL has a name of its own, which sorts first.
    part = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("-"))
    row = F.struct(F.col(id_column).alias("id"), *[c.alias(f"carried_{name}") for name, c in (carry or {}).items()])
    leaf = leaf_digest(*[F.col(c) for c in columns])
    leaves = rows.select(part.alias("part"), F.col(id_column).cast("long").alias("id"), leaf.alias("node"), row.alias("row"))
    slots, sizes = _with_slots(leaves, scratch, directory_rows)
    passes, subroots = _reduce(slots, sizes, scratch, "blocks")
    slot = F.row_number().over(Window.orderBy("part")).cast("long") - 1
    groups = scratch.store(subroots.select(F.lit("").alias("part"), slot.alias("slot"), F.col("top").alias("node"), F.col("part").alias("row")), "groups")
    group_passes, root = _reduce(groups, groups.groupBy("part").agg(F.count("*").alias("n")), scratch, "group-blocks")
    ways = _paths(group_passes).join(root, "part").select(
        F.col("row").alias("part"), F.col("node").alias("subroot"), F.col("top").alias("root"), F.col("path").alias("last_path")
    )
    return _paths(passes).join(ways, "part").select(
        F.col("row.id").alias(id_column),
        F.col("node").alias("leaf"),
        "subroot",
        "root",
        F.concat("path", "last_path").alias("path"),
        *[F.col(f"row.carried_{name}").alias(name) for name in carry or {}],
    )

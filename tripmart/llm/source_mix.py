"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is a number of shards made of equal blocks of words. Its blocks are given out
one by one, each to the source with the highest quotient target / (2 * blocks given + 1).
A shard holds the blocks between two points of this sequence, so its quotas are whole
numbers, never negative, and add up to the apportionment of all blocks.

The texts of a source lie in one long line, in an order drawn from their ids, which is cut
into blocks. The source fills its quotas with these blocks in a seeded order, and begins
again when they are used up. Texts do not divide evenly, so at the end a source may be a few
blocks ahead or behind: its last block is cut where its target is reached, and blocks
beyond its quotas go to the shards in turn. So every source meets its target to the
word, however small it is.

Only names and totals of the sources reach the driver, with one number for each shard.
Which blocks a text covers follows from its place in the line alone, so texts are mixed
independently of each other and a source that holds most of the corpus is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heapreplace
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.text import word_count
from tripmart.session import stored

#: Words in a block, shards of a mix, and documents that are put in order together.
BLOCK_WORDS = 64
MIX_SHARDS = 64
STRETCH_DOCS = 5000


def source_targets(sizes: list[int], weights: list[float], repeats: float) -> list[float]:
    """Words that each source gets when all words are shared by weight.

    No source gets more than `repeats` times its own size; what it cannot take is
    shared among the others by weight, until none is above its limit.
    """
    total, target = float(sum(sizes)), [0.0] * len(sizes)
    capped: set[int] = set()
    while True:
        open_ = [k for k in range(len(sizes)) if k not in capped]
        left = total - sum(target[k] for k in capped)
        weight = sum(weights[k] for k in open_)
        for k in open_:
            target[k] = left * weights[k] / weight if weight else 0.0
        over = [k for k in open_ if target[k] > repeats * sizes[k]]
        if not over:
            return target
        for k in over:
            target[k] = float(repeats * sizes[k])
        capped.update(over)


def apportion(targets: np.ndarray, seats: int) -> np.ndarray:
    """Whole numbers that add up to `seats`, by the highest quotients target / (2 * given + 1).

    Ties go to the earlier entry. Most seats are given at once, from a divisor
    that gives too few; the rest one by one.
    """
    given = np.zeros(len(targets), np.int64)
    if seats <= 0 or not (targets > 0).any():
        return given
    low = (targets / targets.sum()) * max(seats - len(targets), 0)
    given = np.maximum(np.floor(low + 0.5).astype(np.int64) - 1, 0)
    quotients = [(-target / (2 * n + 1), k) for k, (target, n) in enumerate(zip(targets.tolist(), given.tolist()))]
    heapify(quotients)
    for _ in range(seats - int(given.sum())):
        k = quotients[0][1]
        given[k] += 1
        heapreplace(quotients, (-float(targets[k]) / (2 * int(given[k]) + 1), k))
    return given


def quota_ends(targets: np.ndarray, shards: int) -> np.ndarray:
    """For each shard (row) and source (column), the blocks that the source gives up to the end of the shard."""
    blocks = int(targets.sum()) // BLOCK_WORDS
    return np.array([apportion(targets, blocks * (k + 1) // shards) for k in range(shards)])


def _fill(start: np.ndarray, size: np.ndarray, line: int, words: int, ends: np.ndarray, seed: int):
    """(document, shard, words) of all texts, given where they start in a source's line of `line` words.

    The source gives `words` words in all; ends are its quotas up to each shard.
    """
    blocks = -(-line // BLOCK_WORDS)
    short = line - (blocks - 1) * BLOCK_WORDS
    # A seeded order of the blocks: multiply by a number without a common factor, then shift.
    factor = next(f for f in range(1_000_003 + seed, 2_000_003 + seed) if gcd(f, blocks) == 1)
    first = start // BLOCK_WORDS
    count = np.where(size > 0, (start + size - 1) // BLOCK_WORDS - first + 1, 0)
    doc = np.repeat(np.arange(len(size)), count)
    block = np.arange(len(doc)) + np.repeat(first - (count.cumsum() - count), count)
    rank = (block * factor + seed) % blocks
    last = ((blocks - 1) * factor + seed) % blocks
    before = rank * BLOCK_WORDS - np.where(rank > last, BLOCK_WORDS - short, 0)
    length = np.where(block == blocks - 1, short, BLOCK_WORDS)
    begin = np.maximum(start[doc] - block * BLOCK_WORDS, 0)
    end = np.minimum(start[doc] + size[doc] - block * BLOCK_WORDS, length)
    found = []
    for turn in range(words // line + 1):
        used = np.clip(words - turn * line - before, 0, length)
        got = np.clip(np.minimum(end, used) - begin, 0, None)
        number = turn * blocks + rank
        shard = np.where(number < ends[-1], np.searchsorted(ends, number, "right"), number % len(ends))
        found.append(np.stack([doc, shard, got])[:, got > 0])
    return np.concatenate(found, axis=1)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    repeats: int = 3,
    seed: int = 17,
    shards: int = MIX_SHARDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """One row per document: id, source, size, source_size, target, taken, shards and shard_words.

    Sizes count words. Sources in code-point order, NULL last, get the weights in
    turn. taken is how many of the document's words the mix holds, repeats
    counted: never more than `repeats` times its size, and for a source its target
    in all, rounded to whole words. shards lists the shards of the mix that these words go
    to, and shard_words how many go to each. Equal inputs give equal mixes, also where ids
    are missing or repeat. Empty texts take no part.
    """
    sized = docs.select(
        # Ids travel as text, as pandas would turn integers with a NULL among them into floats.
        F.col(id_column).cast("string").alias("id"),
        F.col(source_column).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_column)), F.lit("")).alias("name"),
        word_count(F.col(text_column)).alias("size"),
        F.xxhash64(id_column, F.lit(seed)).alias("order"),
    )
    sized = stored(sized, "source-mix")
    # One row per source comes to the driver: names and totals, never documents.
    sources = sized.groupBy("source", "name").agg(F.sum("size").alias("n"), F.count("*").alias("docs")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] for r in sources]
    targets = source_targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], repeats)
    ends = quota_ends(np.array(targets), shards)
    place = {r["name"]: k for k, r in enumerate(sources)}

    def mix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            start, size = rows["start"].to_numpy(), rows["size"].to_numpy()
            source = rows["name"].map(place).to_numpy()
            found = [np.zeros((3, 0), np.int64)]
            for k in np.unique(source):
                at = np.flatnonzero(source == k)
                if sizes[k]:
                    doc, *rest = _fill(start[at], size[at], sizes[k], round(targets[k]), ends[:, k], seed)
                    found.append(np.stack([at[doc], *rest]))
            doc, shard, words = np.concatenate(found, axis=1)
            pairs, which = np.unique(doc * shards + shard, return_inverse=True)
            by_pair = np.bincount(which, words, len(pairs)).astype(np.int64)
            cuts = np.searchsorted(pairs, np.arange(1, len(rows)) * shards)
            yield rows[["id", "source", "size"]].assign(
                source_size=[sizes[k] for k in source],
                target=[targets[k] for k in source],
                taken=np.bincount(doc, words, len(rows)).astype(np.int64),
                shards=np.split(pairs % shards, cuts),
                shard_words=np.split(by_pair, cuts),
            )

    # Where each text starts in its source's line: its place in a stretch, after all earlier stretches.
    stretches = max(1, sum(r["docs"] for r in sources) // STRETCH_DOCS)
    dealt = sized.withColumn("stretch", F.pmod(F.xxhash64("order"), F.lit(stretches)))
    lines = dealt.groupBy("name", "stretch").agg(F.sum("size").alias("line"))
    lines = lines.select("name", "stretch", (F.sum("line").over(Window.partitionBy("name").orderBy("stretch")) - F.col("line")).alias("earlier"))
    inside = Window.partitionBy("name", "stretch").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("upto", F.sum("size").over(inside)).join(lines, ["name", "stretch"])
    placed = placed.select("id", "source", "name", "size", (F.col("earlier") + F.col("upto") - F.col("size")).alias("start"))
    schema = "id string, source string, size long, source_size long, target double, taken long, shards array<int>, shard_words array<long>"
    mixed = placed.mapInPandas(mix, schema)
    return mixed.withColumn("id", F.col("id").cast(docs.schema[id_column].dataType)).withColumnRenamed("id", id_column)


def take_documents(docs: DataFrame, id_column: str = "doc_id", seed: int = 17, **settings) -> DataFrame:
    """The mix as whole documents, each as often as it is taken, with the columns of docs.

    A document of which the mix takes a part stays whole with a probability equal to
    that part, drawn from its id, so sources still meet their targets on average.
    Rows that share an id are taken equally often.
    """
    mixed = mix_sources(docs, id_column=id_column, seed=seed, **settings).where("taken > 0")
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit(seed + 1)), F.lit(1 << 20)) / float(1 << 20)
    copies = mixed.select(F.col(id_column).alias("id"), F.floor(F.col("taken") / F.col("size") + draw).cast("int").alias("copies"))
    copies = copies.groupBy("id").agg(F.max("copies").alias("copies")).where("copies > 0").withColumnRenamed("id", "mixed_id")
    # The document travels as one column, so its own names cannot clash with those used here.
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(id_column).alias("id"))
    taken = whole.join(copies, F.col("id").eqNullSafe(F.col("mixed_id")))
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("doc.*")

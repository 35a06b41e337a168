"""Benchmark decontamination: MinHash containment search for short test items inside long documents.

An item leaks into a document that contains at least `containment` of the item's
distinct word shingles, wherever they stand. Jaccard similarity is useless here,
as a long document dwarfs the item, so the search rests on the item's side
alone. Items are partitioned by the size of their shingle set. In each partition
an item is represented by its m smallest shingle hashes, a MinHash sketch whose
length m follows from the partition's largest size: a document that holds enough
of the item can miss at most m - 1 of its shingles, so it holds one of the
sketch. Documents that meet a sketch are verified by exact containment.

The benchmark is searched in blocks of bounded size, so what is sent to the
executors never grows with it; each block is one pass over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import LOWER, mix

#: Bytes of benchmark text in one block.
BLOCK_BYTES = 16_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class ItemIndex:
    """The sketches and full shingle sets of one block of items."""

    def __init__(self, items: list[tuple[int, str]], n: int, containment: float):
        self.words, lengths = {}, set()
        sets = {}
        for item, text in items:
            words = text.encode().translate(LOWER).split()
            if words:
                ids = [self.words.setdefault(w, len(self.words) + 1) for w in words]
                # An item shorter than a shingle is one shingle of all its words.
                length = min(n, len(words))
                lengths.add(length)
                sets[item] = np.unique(self._shingles(np.array(ids, np.uint64), length))
        self.lengths = sorted(lengths)
        self.sizes = {item: len(s) for item, s in sets.items()}
        self.needed = {item: int(np.ceil(containment * size - 1e-9)) for item, size in self.sizes.items()}
        partitions = defaultdict(list)
        for item, size in self.sizes.items():
            partitions[size.bit_length()].append(item)
        sketch = [
            sets[item][: max(self.sizes[i] - self.needed[i] for i in members) + 1]
            for members in partitions.values()
            for item in members
        ]
        self.sketch = np.unique(np.concatenate(sketch)) if sketch else np.empty(0, np.uint64)
        pairs = [(h, item) for item, s in sets.items() for h in s.tolist()]
        self.items_of = defaultdict(list)
        for h, item in pairs:
            self.items_of[h].append(item)

    def _shingles(self, ids: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the shingles whose words are all known."""
        count = len(ids) - length + 1
        if count < 1:
            return np.empty(0, np.uint64)
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        at = np.flatnonzero(known[length:] - known[:count] == length)
        h = np.zeros(len(at), np.uint64)
        for k in range(length):
            h = mix(h * _FACTOR + ids[at + k])
        return h

    def search(self, text: str) -> list[tuple[int, int]]:
        """(item, shared shingles) for every item that the text holds enough of."""
        known = self.words.get
        words = text.encode().translate(LOWER).split()
        ids = np.fromiter((known(w, 0) for w in words), np.uint64, len(words))
        hashes = np.unique(np.concatenate([np.empty(0, np.uint64), *(self._shingles(ids, k) for k in self.lengths)]))
        if not len(hashes) or not np.isin(hashes, self.sketch, assume_unique=True).any():
            return []
        shared: dict[int, int] = defaultdict(int)
        for h in hashes.tolist():
            for item in self.items_of.get(h, ()):
                shared[item] += 1
        return [(item, count) for item, count in sorted(shared.items()) if count >= self.needed[item]]


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[str | None, str]]]:
    """The distinct items in blocks of at most about BLOCK_BYTES, fetched one block at a time."""
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    items = items.where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(total // BLOCK_BYTES) + 1
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k)
        yield [(row["item"], row["text"]) for row in block.toLocalIterator()]


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    containment: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per document and item found in it: the two ids, shared_shingles, item_shingles, containment.

    A-Z are lower-cased. An item shorter than a shingle is found where all its words
    stand in a row. NULL texts and texts without words match nothing. If one item id, NULL included,
    stands for several texts, each text is searched and the id is reported once, for its best match.
    """
    spark = docs.sparkSession
    # Ids travel as text, as pandas would turn integers with a NULL among them into floats.
    texts = docs.select(F.col(id_column).cast("string").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    found = None
    for block in _blocks(benchmark, item_column, item_text_column):
        rows = sorted(block, key=lambda row: (row[0] or "", row[1]))
        index = spark.sparkContext.broadcast(
            (ItemIndex([(k, text) for k, (_, text) in enumerate(rows)], shingle_words, containment), [r[0] for r in rows])
        )

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            items, names = index.value
            for batch in batches:
                hits = [
                    (doc, names[k], shared, items.sizes[k], shared / items.sizes[k])
                    for doc, text in zip(batch["id"], batch["text"])
                    for k, shared in items.search(text)
                ]
                yield pd.DataFrame(hits, columns=["id", "item", "shared", "size", "containment"])

        schema = "id string, item string, shared long, size long, containment double"
        part = texts.mapInPandas(search, schema)
        found = part if found is None else found.unionByName(part)
    best = found.groupBy("id", "item").agg(F.max(F.struct("containment", "shared", "size")).alias("best"))
    return best.select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column),
        F.col("item").cast(benchmark.schema[item_column].dataType).alias(item_column),
        F.col("best.shared").alias("shared_shingles"),
        F.col("best.size").alias("item_shingles"),
        F.col("best.containment").alias("containment"),
    )

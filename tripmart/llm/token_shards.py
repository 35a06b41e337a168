"""Token ids in binary shards, with constant-time access by document id.

A shard is one row of a Parquet table:

    part, number    order of the shards: documents ascend by id over all of them
    first_id, last_id, n_tokens
    tokens          the ids of its documents, one after another, as little-endian unsigned 32-bit integers
    ids             its distinct document ids, ascending, as 64-bit integers
    ends            where each document id's tokens end, counted in tokens
    index_sizes, index_bits, index_ranks   a minimal perfect hash over the ids, ready for lookups
    prints, places  for each slot of the hash: a fingerprint of its id, and the id's place in `ids`

A reader that wants one document opens the shard whose range holds the id, asks
the hash for its slot, compares the fingerprint, and cuts the tokens out. Spark
commits the table as a whole, so a lost executor leaves no half-written shard.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, batched, chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.perfect_hash import PerfectHash, fingerprints

#: A shard is closed once it holds so many tokens.
SHARD_TOKENS = 1 << 20
#: Stands for NULL among the ids of a shard.
NO_ID = -(1 << 63)
#: Words whose token ids a worker remembers.
KNOWN_WORDS = 1_000_000
#: New words that the tokenizer gets as one text.
JOINED_WORDS = 200
#: Characters of the texts that are encoded together.
PIECE = 1 << 24

SHARD_SCHEMA = (
    "part int, number int, first_id long, last_id long, n_tokens long, tokens binary, ids binary, ends binary, "
    "index_sizes binary, index_bits binary, index_ranks binary, prints binary, places binary"
)


class Encoder:
    """Texts to the bytes of their token ids."""

    def __init__(self, tokenizer: str, by_word: bool):
        self.tokenizer, self.by_word, self.known = Tokenizer.from_str(tokenizer), by_word, {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        joined = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = accumulate((4 * len(i) for i in ids), initial=0)
        return [joined[a:b] for a, b in pairwise(ends)]

    def _encode_joined(self, words: Sequence[str]) -> Iterator[bytes]:
        """The ids of each word, from texts of many words: the tokenizer spends more on starting a text than on a word."""
        groups = list(batched(words, JOINED_WORDS))
        for group, encoding in zip(groups, self.tokenizer.encode_batch(list(map(" ".join, groups)), add_special_tokens=False)):
            ids = np.array(encoding.ids, "<u4").tobytes()
            starts = [start for start, _ in encoding.offsets]
            ends = accumulate((len(word) + 1 for word in group), initial=0)
            for a, b in pairwise(bisect_left(starts, end) for end in ends):
                yield ids[4 * a : 4 * b]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for some in _pieces(texts):
            yield from self._encode_words(some) if self.by_word else self._encode(some)

    def _encode_words(self, texts: list[str]) -> Iterator[bytes]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        found = split.flatten().dictionary_encode()
        words = found.dictionary.to_pylist()
        new = [w for w in words if w not in self.known]
        for some in batched(new, JOINED_WORDS * 256):
            self.known.update(zip(some, self._encode_joined(some)))
        tokens = [self.known[w] for w in words]
        if len(self.known) > KNOWN_WORDS:
            self.known = dict(zip(words, tokens))  # frequent words are among these
        places, ends = found.indices.to_numpy(), split.offsets.to_pylist()
        for a, b in pairwise(ends):
            yield b"".join(map(tokens.__getitem__, places[a:b].tolist()))


def _pieces(texts: list[str]) -> Iterator[list[str]]:
    """The texts in turn, in lists of about PIECE characters."""
    piece, size = [], 0
    for text in texts:
        piece.append(text)
        size += len(text)
        if size >= PIECE:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str, by_word: bool) -> Encoder:
    """The encoder of a Python worker, which keeps its known words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker for each core
    return Encoder(tokenizer, by_word)


def _shard(part: int, number: int, ids: list[int], encoded: list[bytes]) -> tuple:
    """A row of the shard table. Rows of a repeated id follow one another and count as one document."""
    keys, first = np.unique(np.array(ids, np.int64), return_index=True)
    lengths = np.add.reduceat(np.array([len(e) // 4 for e in encoded], np.int64), first)
    index = PerfectHash.build(keys.view(np.uint64))
    slots = index.slots(keys.view(np.uint64))
    prints, places = np.empty(len(keys), np.uint32), np.empty(len(keys), np.uint32)
    prints[slots], places[slots] = fingerprints(keys.view(np.uint64)), np.arange(len(keys))
    arrays = (keys, np.cumsum(lengths), index.sizes, index.words, index.before, prints, places)
    return part, number, ids[0], ids[-1], int(lengths.sum()), b"".join(encoded), *(a.tobytes() for a in arrays)


class Shard:
    """A shard read back: its documents by id."""

    def __init__(self, row):
        array = lambda name, kind: np.frombuffer(getattr(row, name), kind)
        self.tokens, self.ids, self.ends = array("tokens", "<u4"), array("ids", np.int64), array("ends", np.int64)
        self.index = PerfectHash(array("index_sizes", np.int64), array("index_bits", "<u8"), array("index_ranks", np.int64))
        self.prints, self.places = array("prints", np.uint32), array("places", np.uint32)

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens of each id start and end; -1 for ids that the shard does not hold."""
        keys = np.asarray(ids, np.int64).view(np.uint64)
        slots = self.index.slots(keys)
        held = (slots >= 0) & (self.prints[slots] == fingerprints(keys)) if len(self.prints) else slots >= 0
        place = np.where(held, self.places[slots] if len(self.places) else 0, 0).astype(np.int64)
        start = np.where(place > 0, self.ends[place - 1], 0)
        return np.where(held, start, -1), np.where(held, self.ends[place], -1)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode whole texts without special tokens, append end_id to each, and write them as shards in a new folder.

    by_word: the tokenizer drops white space, so a text's ids are those of its words
    in turn, and repeated words are encoded once. Leave it off for tokenizers that
    encode spaces. A NULL text counts as empty. Ids are integers; rows that share an
    id, or have none, are kept together as one document.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = worker_encoder(tokenizer.value, by_word), TaskContext.get().partitionId()
        number, ids, encoded, size = 0, [], [], 0
        for batch in batches:
            for doc, tokens in zip(batch["id"].tolist(), encoder.encode(batch["text"].tolist())):
                if size >= 4 * SHARD_TOKENS and doc != ids[-1]:
                    yield pd.DataFrame([_shard(part, number, ids, encoded)], columns=columns)
                    number, ids, encoded, size = number + 1, [], [], 0
                ids.append(doc)
                encoded.append(tokens + end)
                size += len(encoded[-1])
        if ids:
            yield pd.DataFrame([_shard(part, number, ids, encoded)], columns=columns)

    columns = [c.split()[0] for c in SHARD_SCHEMA.split(", ")]
    rows = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInPandas(encode, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def token_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the shards at `path`: doc_id, start, n_tokens, ids_crc32.

    start counts the tokens of all documents before it; the checksum covers the
    bytes of its ids.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                shard = Shard(row)
                start, end = shard.find(shard.ids)
                sums = [zlib.crc32(shard.tokens[a:b]) for a, b in zip(start.tolist(), end.tolist())]
                yield pd.DataFrame(
                    {"part": row.part, "number": row.number, "doc_id": shard.ids, "at": start, "n_tokens": end - start, "ids_crc32": sums}
                )

    rows = shards.mapInPandas(
        documents, "part int, number int, doc_id long, at long, n_tokens long, ids_crc32 long"
    )
    # Lengths of the shards only, a few dozen bytes for every million tokens.
    before = shards.select(
        "part", "number", F.expr("sum(n_tokens) OVER (ORDER BY part, number) - n_tokens").alias("before")
    )
    return rows.join(before, ["part", "number"]).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_tokens(spark: SparkSession, path: str, ids: list[int]) -> DataFrame:
    """The token ids of a few documents: doc_id and tokens. Ids that no shard holds give no row."""
    wanted = sorted(set(ids))
    in_range = F.exists(F.array(*map(F.lit, wanted)), lambda k: (k >= F.col("first_id")) & (k <= F.col("last_id")))
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                shard, keys = Shard(row), np.array(wanted, np.int64)
                found = [(k, shard.tokens[a:b].tolist()) for k, a, b in zip(wanted, *map(np.ndarray.tolist, shard.find(keys))) if a >= 0]
                yield pd.DataFrame(found, columns=["doc_id", "tokens"])

    return shards.where(in_range).mapInPandas(cut, "doc_id long, tokens array<long>")

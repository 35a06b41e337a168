"""Removal of long repeated passages with suffix arrays built by induced sorting.

A byte goes if it lies in a string of `length` bytes that also starts anywhere
else in the corpus. One suffix array over everything cannot be built in pieces,
so the text is first dealt into shards that need not see each other:

1. Every window of `length` bytes is filed under its anchor, the stretch of
   `anchor` bytes in it with the smallest hash. Equal windows have equal anchors,
   and neighbouring windows mostly share theirs, so a document becomes a short list
   of runs. An anchor found once in the corpus cannot be part of a repeat.
2. Runs with the same anchor and the same text around it repeat as a whole.
3. What is left are runs whose anchor repeats in different surroundings, mostly
   where copies differ or end. They are gathered in shards by anchor. Each shard
   gets a suffix array by induced sorting, in which the anchor counts as one symbol,
   and the permuted common prefixes tell which windows occur twice.

An anchor with more than `SHARD_RUNS` different surroundings, such as a passage
quoted everywhere, would overload a shard. Its windows are counted one by one by
Spark instead, which needs no group in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.suffix_array import common_prefixes, suffix_array
from tripmart.llm.text import mix
from tripmart.session import ScratchTables

#: Different surroundings of one anchor, and of all anchors of a shard on average.
SHARD_RUNS = 1000
RUNS_PER_SHARD = 200

#: Longest stretch of a text that is hashed at once.
_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int) -> np.ndarray:
    p = np.full(_PIECE + 1, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class _Hashes:
    """Hashes of any stretches of a text, from prefix sums of its bytes times powers of a base."""

    def __init__(self, text: np.ndarray):
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTES[text] * _UP[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _DOWN[start])

    def windows(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * _DOWN[:n])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in each window of `width`."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if span < width else values


def text_runs(text: bytes, length: int, anchor: int) -> np.ndarray:
    """Rows (anchor hash, hash of the whole run, start, number of windows, start of the anchor)."""
    out = []
    low = np.uint64(2 * _PIECE - 1)
    for offset in range(0, max(len(text) - length + 1, 0), _PIECE - length + 1):
        piece = np.frombuffer(text, np.uint8)[offset : offset + _PIECE]
        hashes = _Hashes(piece)
        anchors = hashes.windows(anchor)
        # The place in the low bits makes the leftmost of equal anchors the smallest.
        ranked = (anchors & ~low) | np.arange(len(anchors), dtype=np.uint64)
        best = _smallest(ranked, length - anchor + 1)
        start = np.flatnonzero(np.append(True, best[1:] != best[:-1]))
        count = np.diff(np.append(start, len(best)))
        place = (best[start] & low).astype(np.int64)
        whole = hashes.of(start, start + count + length - 1) + mix((place - start).astype(np.uint64))
        rows = (anchors[place].view(np.int64), whole.view(np.int64), start + offset, count, place + offset)
        out.append(np.stack(rows, axis=1))
    return np.concatenate(out) if out else np.empty((0, 5), np.int64)


def repeated_starts(runs: list[tuple[int, bytes, bytes]], need: int) -> list[np.ndarray]:
    """For each run, the places in its left part where a string starts that occurs twice in the shard.

    A run is (anchor, bytes before it, bytes after it), and a string has `need`
    symbols, of which the anchor is one.
    """
    anchors = {a: k for k, a in enumerate(dict.fromkeys(a for a, _, _ in runs), len(runs) + 256)}
    parts, starts, at = [], [], 0
    for k, (anchor, left, right) in enumerate(runs):
        # Each run ends with a symbol of its own, the last one with 0, so no match reaches over an end.
        ends = [anchors[anchor]], np.frombuffer(right, np.uint8) + np.int64(len(runs)), [len(runs) - 1 - k]
        parts += [np.frombuffer(left, np.uint8) + np.int64(len(runs)), *map(np.asarray, ends)]
        starts.append(at)
        at += len(left) + len(right) + 2
    text = np.concatenate(parts).astype(np.int64)
    before, common = common_prefixes(text, suffix_array(text))
    found = np.flatnonzero(common >= need)
    repeated = np.zeros(len(text), bool)
    repeated[found] = repeated[before[found]] = True
    return [np.flatnonzero(repeated[s : s + len(left) + 1]) for s, (_, left, _) in zip(starts, runs)]


def _stretches(starts: np.ndarray) -> list[tuple[int, int]]:
    """Runs of consecutive numbers as (first, count)."""
    if not len(starts):
        return []
    first = np.flatnonzero(np.append(True, np.diff(starts) > 1))
    return list(zip(starts[first].tolist(), np.diff(np.append(first, len(starts))).tolist()))


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    anchor: int = 280,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: id, kept (the remaining bytes), n_bytes, n_removed and n_spans.

    Texts count as UTF-8 bytes, NULL as none. Strings never reach over the end of a
    document and are judged on the input, not on what is left. Documents are told
    apart by their text, so ids may be NULL or repeat.
    """
    spark = docs.sparkSession
    scratch = ScratchTables(spark, "repeated-passages")
    raw = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_column).alias("id"), raw.alias("text")).select(
        "id", F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"), "text"
    )
    key = ["k1", "k2"]
    run_columns = ["anchor", "whole", "start", "count", "place"]

    def list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_runs(t, length, anchor) for t in batch["text"]]
            sizes = [len(f) for f in found]
            rows = pd.DataFrame(np.concatenate(found) if found else np.empty((0, 5), np.int64), columns=run_columns)
            yield rows.assign(k1=np.repeat(batch["k1"].to_numpy(), sizes), k2=np.repeat(batch["k2"].to_numpy(), sizes))

    runs = texts.where(F.octet_length("text") >= length).select(*key, "text")
    runs = runs.mapInPandas(list_runs, "anchor long, whole long, start int, count int, place int, k1 long, k2 long")
    runs = scratch.store(runs, "runs")

    # Surroundings of each anchor that occurs at least twice.
    wholes = runs.groupBy("anchor", "whole").agg(F.count("*").alias("times"))
    wholes = scratch.store(wholes, "wholes")
    anchors = wholes.groupBy("anchor").agg(F.count("*").alias("variants"), F.sum("times").alias("total"))
    repeated = scratch.store(wholes.join(anchors.where("total > 1").drop("total"), "anchor"), "repeated")
    places = scratch.store(runs.join(repeated, ["anchor", "whole"]), "places")
    scratch.drop("runs", "wholes")
    covered = places.where("times > 1").select(*key, "start", "count")

    # One example of every variant of the anchors that have several, with its text.
    examples = places.where("variants > 1")
    first = examples.where("times > 1").groupBy("anchor", "whole").agg(F.min(F.struct(*key, "start", "count", "place")).alias("e"))
    examples = examples.where("times = 1").select("anchor", "variants", "times", *key, "start", "count", "place").unionByName(
        first.join(repeated, ["anchor", "whole"]).select("anchor", "variants", "times", "e.*")
    )
    wanted = examples.groupBy(*key).agg(F.collect_list(F.struct("anchor", "variants", "times", "start", "count", "place")).alias("runs"))
    wanted = scratch.store(wanted, "wanted")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (r["anchor"], r["variants"], r["times"], k1, k2, r["start"], r["count"],
                 text[r["start"] : r["place"]], text[r["place"] + anchor : r["start"] + r["count"] + length - 1])
                for k1, k2, text, listed in zip(batch["k1"], batch["k2"], batch["text"], batch["runs"])
                for r in listed
            ]
            yield pd.DataFrame(rows, columns=cut_columns)

    cut_columns = ["anchor", "variants", "times", "k1", "k2", "start", "count", "left", "right"]
    cut_schema = "anchor long, variants long, times long, k1 long, k2 long, start int, count int, left binary, right binary"
    distinct = texts.join(wanted, key).select(*key, "text", "runs")
    pieces = scratch.store(distinct.mapInPandas(cut, cut_schema).dropDuplicates(["anchor", "k1", "k2", "start"]), "pieces")

    shards = pieces.count() // RUNS_PER_SHARD + 1
    result_schema = "k1 long, k2 long, start int, count int"

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["anchor", "k1", "k2", "start"])
        found = repeated_starts(list(zip(shard["anchor"], shard["left"], shard["right"])), length - anchor + 1)
        rows = [
            (k1, k2, start + at, n)
            for k1, k2, start, count, starts in zip(shard["k1"], shard["k2"], shard["start"], shard["count"], found)
            for at, n in _stretches(starts[starts < count])
        ]
        return pd.DataFrame(rows, columns=["k1", "k2", "start", "count"])

    small = pieces.where(F.col("variants") <= SHARD_RUNS)
    resolved = small.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInPandas(search, result_schema)

    def single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                text = np.frombuffer(r.left + r.right, np.uint8)
                n = np.arange(r.count)
                h = _Hashes(text).of(n, n + length - anchor) + mix(len(r.left) - n.astype(np.uint64))
                yield pd.DataFrame({"anchor": r.anchor, "h": h.view(np.int64), "k1": r.k1, "k2": r.k2, "start": r.start + n})

    windows = pieces.where(F.col("variants") > SHARD_RUNS).mapInPandas(
        single_windows, "anchor long, h long, k1 long, k2 long, start int"
    )
    windows = scratch.store(windows, "windows")
    twice = scratch.store(windows.groupBy("anchor", "h").count().where("count > 1").drop("count"), "twice")
    counted = windows.join(twice, ["anchor", "h"]).select(*key, "start", F.lit(1).alias("count"))

    marks = covered.unionByName(resolved).unionByName(counted).groupBy(*key)
    marks = scratch.store(marks.agg(F.collect_set(F.struct("start", "count")).alias("marks")), "marks")
    scratch.drop("places", "repeated", "wanted", "pieces", "windows", "twice")

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def remove(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, listed in zip(texts, marks):
            if listed is None:
                rows.append((text, 0, 0))
                continue
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, [m["start"] for m in listed], 1)
            np.add.at(change, [m["start"] + m["count"] + length - 1 for m in listed], -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((kept, int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    cleaned = texts.join(marks, key, "left").select("id", "text", remove("text", "marks").alias("r"))
    return cleaned.select(
        F.col("id").alias(id_column), F.octet_length("text").cast("long").alias("n_bytes"), "r.kept", "r.n_removed", "r.n_spans"
    )

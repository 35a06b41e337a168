"""Word pairs, triples and quadruples that occur together more often than their parts suggest.

Two passes over the texts count phrases. Each task counts those of its documents in a
burst trie over word ids and hands them on as sorted runs; Spark adds the runs up,
dealt by their first word and a part of the second, so that the phrases of a very
frequent word spread over many tasks. The second pass counts longer phrases, and only
where every pair of neighbouring words is itself frequent: no other can be.

A word's id is a 64-bit hash of its language and spelling, so no table of all words
is ever needed in one place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripmart.llm.phrase_trie import CONTAINER, PhraseTrie
from tripmart.session import ScratchTables

#: Stands for a boundary that no phrase crosses; this byte occurs in no UTF-8 text.
BOUNDARY = b"\xff"
BOUNDARY_CHARACTERS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + BOUNDARY_CHARACTERS, b"abcdefghijklmnopqrstuvwxyz" + BOUNDARY * len(BOUNDARY_CHARACTERS)
)
#: Text that a task cuts into words at once, and phrases or words that it holds at most between two batches.
BATCH_BYTES, HELD_PHRASES = 4 << 20, 3_000_000
#: Bits of the table that tells frequent pairs: 16 MB. Chance hits only cost time.
PAIR_BITS = 27
UNKNOWN_LANGUAGE = "und"


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language, joined at boundaries up to a few megabytes."""
    waiting: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            waiting.setdefault(lang, []).append(text)
            sizes[lang] += len(text)
            if sizes[lang] > BATCH_BYTES:
                yield lang, BOUNDARY.join(waiting.pop(lang))
                del sizes[lang]
    for lang, texts in waiting.items():
        yield lang, BOUNDARY.join(texts)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).replace(BOUNDARY, b" " + BOUNDARY + b" ").split()


def _ids(words: list[bytes], lang: str, distinct) -> np.ndarray:
    """A 64-bit id for each word, 0 for boundaries."""
    seed = xxh3_64_intdigest(lang)
    table = {w: xxh3_64_intdigest(w, seed) or 1 for w in distinct} | {BOUNDARY: 0}
    return np.fromiter(map(table.__getitem__, words), np.uint64, len(words))


def _pair_slot(first, second):
    """Place of a pair in the table of frequent pairs, for numpy arrays."""
    return (first ^ (second >> np.uint64(17))) & np.uint64((1 << PAIR_BITS) - 1)


def _rows(ids: np.ndarray, n: np.ndarray, width: int, lead: int = 0) -> pa.RecordBatch:
    """Phrases as Arrow rows: `lead` NULL text columns, word ids (0 becomes NULL), counts."""
    columns = [pa.nulls(len(n), pa.string())] * lead
    columns += [pa.array(row.view(np.int64), mask=row == 0) for row in ids] + [pa.array(n)]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "word"][:lead] + [f"w{k + 1}" for k in range(width)] + ["n"])


def _short_phrases(container: int, held: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of words and pairs, and of all words of a language (a row without a word)."""

    def word_rows(found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in found.items():
            total = sum(counts.values())
            words = list(counts)
            ids = _ids(words, lang, words).view(np.int64).tolist()
            part = TaskContext.get().partitionId() % 1024  # spreads the totals over as many rows at most
            columns = [[lang] * (len(words) + 1), [None, *(w.decode() for w in words)], [part, *ids]]
            columns = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))]
            columns += [pa.nulls(len(words) + 1, pa.int64()), pa.array([total, *counts.values()], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "w1", "w2", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, found = PhraseTrie(container), {}
        for lang, text in _text_batches(batches):
            words = _words(text)
            counts = Counter(words)
            ids = _ids(words, lang, counts)
            del counts[BOUNDARY]
            found.setdefault(lang, Counter()).update(counts)
            if sum(map(len, found.values())) > held // 4:
                yield from word_rows(found)
                found = {}
            pairs = np.stack([ids[:-1], ids[1:]])[:, (ids[:-1] != 0) & (ids[1:] != 0)]
            trie.add(pairs, np.ones(pairs.shape[1], np.int64))
            for run in trie.spill(held):
                yield _rows(*run, 2, 2)
        yield from word_rows(found)
        for run in trie.take():
            yield _rows(*run, 2, 2)

    return count


def _long_phrases(container: int, held: int, known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of phrases of three and four words whose neighbours are all frequent pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, table = PhraseTrie(container), known.value
        for lang, text in _text_batches(batches):
            words = _words(text)
            ids = _ids(words, lang, set(words))
            slot = _pair_slot(ids[:-1], ids[1:])
            pair = (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
            pair &= (ids[:-1] != 0) & (ids[1:] != 0)
            for length in (3, 4):
                at = np.flatnonzero(np.logical_and.reduce([pair[k : len(pair) - length + 2 + k] for k in range(length - 1)]))
                phrases = np.stack([ids[at + k] if k < length else np.zeros(len(at), np.uint64) for k in range(4)])
                trie.add(phrases, np.ones(len(at), np.int64))
            for run in trie.spill(held):
                yield _rows(*run, 4)
        for run in trie.take():
            yield _rows(*run, 4)

    return count


def _added_up(runs: DataFrame) -> DataFrame:
    """Runs merged by prefix: the first word's id and ten bits of the second one's."""
    second = F.coalesce("w2", F.lit(0))
    prefix = F.col("w1").bitwiseXOR(F.shiftrightunsigned(second, 54))
    keys = [c for c in runs.columns if c != "n"]
    return runs.withColumn("prefix", prefix).repartition("prefix").groupBy("prefix", *keys).agg(F.sum("n").alias("n")).drop("prefix")


def _frequent_pair_table(pairs: DataFrame) -> np.ndarray:
    """A bit for each pair, in an array of fixed size that Spark fills piece by piece."""
    mask = F.lit((1 << PAIR_BITS) - 1).cast("long")
    slot = F.col("w1").bitwiseXOR(F.shiftrightunsigned("w2", 17)).bitwiseAND(mask) + 1
    pieces = pairs.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("piece"))
    table = np.zeros(1 << (PAIR_BITS - 3), np.uint8)
    for row in pieces.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        table[(row["piece"] - 1) * len(bits) :][: len(bits)] = bits
    return table


def count_phrases(
    docs: DataFrame, least: int, scratch: ScratchTables, container: int = CONTAINER, held: int = HELD_PHRASES
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(totals, words, phrases) of the columns lang and text.

    totals has the number n of all words by lang; words and phrases have what occurs at
    least `least` times, as (lang, words, n) with an array of one to four words.
    """
    spark = docs.sparkSession
    texts = docs.where("text <> ''").select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("binary"))
    short = texts.mapInArrow(_short_phrases(container, held), "lang string, word string, w1 long, w2 long, n long")
    short = scratch.store(_added_up(short).where((F.col("n") >= least) | F.expr("word IS NULL AND lang IS NOT NULL")), "short")
    totals = short.where("word IS NULL AND lang IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    words, pairs = short.where("word IS NOT NULL"), short.where("w2 IS NOT NULL")
    known = spark.sparkContext.broadcast(_frequent_pair_table(pairs))
    long = texts.mapInArrow(_long_phrases(container, held, known), "w1 long, w2 long, w3 long, w4 long, n long")
    long = scratch.store(_added_up(long).where(F.col("n") >= least), "long")
    keys = ["w1", "w2", "w3", "w4", "n"]
    phrases = long.unionByName(pairs.select("w1", "w2", "n"), allowMissingColumns=True)
    at = phrases.select(*keys, F.posexplode(F.array_compact(F.array(*keys[:4]))).alias("at", "id"))
    spelled = at.join(words.select(F.col("w1").alias("id"), "lang", "word"), "id").groupBy(*keys)
    spelled = spelled.agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    return (
        totals,
        words.select("lang", F.array("word").alias("words"), "n"),
        scratch.store(spelled.select("lang", F.col("words.word").alias("words"), "n"), "phrases"),
    )


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(
    docs: DataFrame, least: int = 30, covered_percent: int = 80, most: int = 2000, **memory: int
) -> DataFrame:
    """The `most` best phrases of two to four words in each language.

    Columns: lang, rank (from 1), phrase, a (occurrences), l and r (those of its two parts),
    n (all words of the language) and score = floor(2000000 * a / (l + r)). A phrase is cut
    where its score is lowest, ties at the earliest place. Order: score, then a, both
    descending, then phrase.

    Words are runs of characters other than space and tab, with A-Z in lower case; no
    phrase crosses . , ; : ! ? or a line break. Phrases with fewer than `least` occurrences are left
    out, and those that mostly occur inside one longer phrase: if it has at least
    `covered_percent` of their occurrences. A NULL language counts as "und"; NULL and empty
    texts have no words. Repeated rows count each time. Other columns are ignored. `memory` (container, held)
    bounds what a task holds; the result does not depend on it.
    """
    scratch = ScratchTables(docs.sparkSession, "phrases")
    totals, words, phrases = count_phrases(docs, least, scratch, **memory)
    counts = words.unionByName(phrases).select("lang", _text(F.col("words")).alias("part"), "n")

    size = F.size("words")
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": _text(F.slice("words", 1, F.col("cut"))), "right": _text(F.slice("words", F.col("cut") + 1, size))})
    left = counts.select("lang", F.col("part").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("part").alias("right"), F.col("n").alias("r"))
    # In decimals, as the product can exceed 64 bits.
    score = F.expr("CAST(2000000 AS DECIMAL(10, 0)) * CAST(a AS DECIMAL(20, 0)) DIV (l + r)")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    scored = scored.groupBy("lang", _text(F.col("words")).alias("phrase"), "a")
    scored = scored.agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    # Every shorter phrase inside a longer one, with the longer one's count.
    starts = phrases.where(size > 2).select("words", "lang", "n", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    starts = starts.withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
    inner = starts.groupBy("lang", _text(F.slice("words", F.col("start"), F.col("length"))).alias("phrase"))
    covered = scored.join(inner.agg(F.max("n").alias("longer")), ["lang", "phrase"], "left")
    own = covered.where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")

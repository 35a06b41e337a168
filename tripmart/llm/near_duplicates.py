"""Near-duplicate documents by a signature-coordinate inverted join.

Each document is the set of its word shingles, and its MinHash signature has one
coordinate per hash function. A document is posted under each of its
coordinate-value pairs, and two documents are candidates if at least
`match_threshold` of their coordinates agree.

*Prefix.* Two documents that agree on T coordinates still share one posting when
each leaves out its T - 1 most frequent ones, so only the rarest postings are
kept. A coordinate value that no other document has is never posted, and a
document with fewer than T shared values drops out at once.

*Skipping.* Most postings of a large group of copies say the same thing over and
over. First every document is checked against one document of each of its postings
only, the one whose coordinates are the most common: copies of one original agree
more with it than with each other. While postings stay crowded, the documents
outside a posting's largest component are then checked against another member of it, a
different one in each posting, as some copies are like a few others only. Documents
found to belong together are then skipped: inside a posting, members of its largest
component are compared with outsiders, never with each other, and a pair that shares
several postings comes out of one of them only.

*Parity.* Documents that share a common passage often agree on half of their
coordinates without being copies. Each set therefore also has a string of parity
bits, one flipped by each shingle. Two strings never differ in more bits than the
sets differ in shingles, so a pair with too many differing bits is ruled out for
certain.

Every link is confirmed on the full shingle sets; the signatures only choose
what is looked at.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.text import mix, shingle_hashes, word_hashes
from tripmart.session import ScratchTables

COORDINATES = 32
_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_PARITY_BITS = 512
_PACKED = [f"s{k}" for k in range(COORDINATES // 8)]
_PARITY = [f"p{k}" for k in range(_PARITY_BITS // 64)]
_SKETCH = ["n_shingles", *_PACKED, *_PARITY]
#: Most rounds in which documents meet one member of each posting; they end when fewer than one in so many fit it.
_ROUNDS, _ONE_IN = 6, 10
#: Postings are crowded while the last comparison would look at more pairs than this for each row in them.
_CROWDED = 10
#: Up to so many pairs, their ids go to every task, so that only the texts of these move.
_PAIRS_TO_BROADCAST = 1_000_000


def match_threshold(similarity: float, coordinates: int = COORDINATES, missed: float = 1e-5) -> int:
    """The most coordinates that may be asked to agree.

    A pair exactly at the similarity then fails with a probability below
    `missed`; more similar pairs fail less often.
    """
    below = 0.0
    for t in range(coordinates + 1):
        below += comb(coordinates, t) * similarity**t * (1 - similarity) ** (coordinates - t)
        if below > missed:
            return max(t, 1)
    return coordinates


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate the shingle that its hash function puts first; empty for an empty set."""
    if not len(shingles):
        return shingles
    low = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    return shingles[[int(np.argmin((low * seed) ^ (low >> np.uint32(15)))) for seed in _SEEDS]]


def _sketches(n: int):
    """Two hashes that identify the set, the signature, the set's size, a byte of each coordinate, and the parity bits."""

    @F.pandas_udf(f"h1 long, h2 long, signature array<long>, {', '.join(f'{c} long' for c in _SKETCH)}")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            s = shingle_hashes(word_hashes(text), n)
            sig = signature(s)
            h1, h2 = (int(mix(s + np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for k in (1, 2))
            low = (mix(sig) & np.uint64(0xFF)).astype(np.uint8)
            packed = low.view(np.int64) if len(low) else np.zeros(len(_PACKED), np.int64)
            odd = np.bincount((s >> np.uint64(8)).astype(np.int64) % _PARITY_BITS, minlength=_PARITY_BITS) % 2
            parity = np.packbits(odd.astype(bool)).view(np.int64)
            rows.append((h1, h2, sig.view(np.int64), len(s), *packed.tolist(), *parity.tolist()))
        return pd.DataFrame(rows, columns=["h1", "h2", "signature", *_SKETCH])

    return sketch


def _promising(left: str, right: str, threshold: int, similarity: float) -> Column:
    """Whether enough coordinates agree and few enough parity bits differ for two documents to be similar."""
    differ = sum((F.bit_count(F.col(f"{left}.{p}").bitwiseXOR(F.col(f"{right}.{p}"))) for p in _PARITY), F.lit(0))
    sizes = F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")
    few = differ <= sizes * ((1 - similarity) / (1 + similarity)) + 1e-6
    return few & (_matches(left, right) >= threshold)


def _matches(left: str, right: str) -> Column:
    """How many coordinates of two packed signatures agree: the zero bytes of their exclusive or."""
    total = F.lit(0)
    for p in _PACKED:
        x = F.col(f"{left}.{p}").bitwiseXOR(F.col(f"{right}.{p}"))
        for bits in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, bits))
        total = total + F.lit(8) - F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))
    return total


def _compared(pairs: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """The pairs (a, b) with the sizes of the intersection and the union of their full shingle sets."""

    @F.pandas_udf("common long, total long")
    def compare(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        known: dict[str, np.ndarray] = {}

        def shingles(text: str) -> np.ndarray:
            if text not in known:
                if len(known) >= 64:
                    known.clear()
                known[text] = shingle_hashes(word_hashes(text), n)
            return known[text]

        out = []
        for x, y in zip(left, right):
            s, t = shingles(x), shingles(y)
            total = len(np.union1d(s, t))
            out.append((len(s) + len(t) - total, total))
        return pd.DataFrame(out, columns=["common", "total"])

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = texts.join(F.broadcast(ids) if pairs.count() <= _PAIRS_TO_BROADCAST else ids, "id", "left_semi")
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", compare("text_a", "text_b").alias("c")).select("a", "b", "c.*")


def _largest_components(placed: DataFrame, order: Column) -> DataFrame:
    """For each posting that holds several components: the largest one, and its member that comes last in the order.

    `apart` is about how many pairs the others form with all rows of the posting.
    """
    sizes = placed.groupBy("value", "component").agg(F.count("*").alias("n"), F.max(F.struct(order.alias("place"), "id")).alias("last"))
    return (
        sizes.groupBy("value")
        .agg(F.max(F.struct("n", "last", "component")).alias("top"), F.count("*").alias("components"), F.sum("n").alias("n"))
        .where("components > 1")
        .select(
            "value",
            F.col("top.component").alias("largest"),
            F.col("top.last.id").alias("member"),
            ((F.col("n") - F.col("top.n")) * F.col("n").cast("double")).alias("apart"),
        )
    )


def _pairs_apart(inside: DataFrame, threshold: int, similarity: float) -> DataFrame:
    """In each posting, outsiders of its largest component against all other components: promising pairs (a, b), each once.

    `posted` holds all postings of a document; a pair comes out of the first one that it shares.
    """
    x, y = inside.where("component <> largest").alias("x"), inside.alias("y")
    apart = (F.col("x.component") != F.col("y.component")) & (
        (F.col("y.component") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id"))
    )
    first = F.array_min(F.array_intersect("x.posted", "y.posted")) == F.col("x.value")
    met = x.join(y, (F.col("x.value") == F.col("y.value")) & apart & _promising("x", "y", threshold, similarity) & first)
    return met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: id, n_shingles, component_id and kept.

    Documents are linked when their sets of distinct shingles have a Jaccard
    similarity of at least `similarity`, after lower-casing A-Z. component_id is
    the smallest id reachable over links, and kept marks the one document of each
    component that has it. A text with fewer words than a shingle is one shingle;
    a NULL text, or one without words, is linked with nothing. Ids must be
    integers and not repeat.
    """
    spark = docs.sparkSession
    scratch = ScratchTables(spark, "near-duplicates")
    threshold = match_threshold(similarity)
    linked = 100 * F.col("common") >= round(100 * similarity) * F.col("total")
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))

    sketches = scratch.store(
        texts.select("id", _sketches(shingle_words)("text").alias("s")).select("id", "s.*"), "sketches"
    )
    # Documents with the same shingle set stand or fall together: the smallest id represents them.
    some = sketches.where("n_shingles > 0")
    classes = scratch.store(some.groupBy("h1", "h2").agg(F.min("id").alias("id")), "classes")
    rows = some.join(classes.select("id"), "id", "left_semi")
    rows = scratch.store(rows.drop("h1", "h2"), "representatives")

    # Post each document under its rarest shared coordinate values.
    coordinates = rows.select("id", F.posexplode("signature").alias("k", "v")).select("id", F.xxhash64("k", "v").alias("value"))
    shared = coordinates.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    prefix = (
        coordinates.join(shared, "value")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values"), F.sum("n").alias("weight"))
        .where(F.size("values") >= threshold)
        .select("id", "weight", F.explode(F.expr(f"slice(values, 1, size(values) - {threshold - 1})")).alias("p"))
        .select("id", "weight", "p.value")
    )
    packed = rows.select("id", *_SKETCH)
    postings = scratch.store(prefix, "postings")

    # Outsiders of each posting's largest component against one of its members; at first each document is a component.
    placed, links, k = postings.withColumn("component", F.col("id")), None, 0
    few, fruitful = _CROWDED * postings.count(), True
    while True:
        order = F.xxhash64("value", "id", F.lit(k)) if k else F.col("weight")
        mixed = scratch.store(_largest_components(placed, order), f"mixed-{k}")
        if k == _ROUNDS or not fruitful or (k and (mixed.agg(F.sum("apart")).first()[0] or 0) <= few):
            break
        met = placed.join(mixed, "value").where("component <> largest").select(F.col("id").alias("a"), F.col("member").alias("b"))
        leaders = (
            met.distinct()
            .join(packed.select(F.col("id").alias("a"), F.struct(*_SKETCH).alias("x")), "a")
            .join(packed.select(F.col("id").alias("b"), F.struct(*_SKETCH).alias("y")), "b")
            .where(_promising("x", "y", threshold, similarity))
            .groupBy("a")
            .agg(F.max(F.struct(_matches("x", "y").alias("matches"), "b")).alias("best"))
            .select("a", F.col("best.b").alias("b"))
        )
        leaders = scratch.store(leaders, f"leaders-{k}")
        new = scratch.store(_compared(leaders, texts, shingle_words).where(linked).select("a", "b"), f"links-{k}")
        fruitful = new.count() * _ONE_IN > leaders.count()
        links = links.unionByName(new) if links else new
        found = connected_components(links, scratch, f"components-{k}").withColumnRenamed("node", "id")
        placed = postings.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        placed = scratch.store(placed, f"placed-{k}")
        k += 1

    # What is still apart: in each posting, outsiders of its largest component against all other components.
    posted = postings.groupBy("id").agg(F.collect_list("value").alias("posted"))
    inside = placed.join(mixed.select("value", "largest"), "value").drop("weight")
    inside = scratch.store(inside.join(packed, "id").join(posted, "id"), "inside")
    rest = scratch.store(_pairs_apart(inside, threshold, similarity), "rest")
    more = scratch.store(_compared(rest, texts, shingle_words).where(linked).select("a", "b"), "more-links")
    components = connected_components(links.unionByName(more), scratch, "components")
    components = scratch.store(
        classes.join(components.withColumnRenamed("node", "id"), "id", "left").select(
            "h1", "h2", F.coalesce("component", "id").alias("component")
        ),
        "classes-placed",
    )
    scratch.drop("classes", "representatives", "postings", "inside", "rest", "more-links", f"mixed-{k}")
    scratch.drop(*(f"{name}-{j}" for name in ("mixed", "leaders", "links", "placed") for j in range(k)))
    placed = sketches.select("id", "n_shingles", "h1", "h2").join(components, ["h1", "h2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return placed.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )

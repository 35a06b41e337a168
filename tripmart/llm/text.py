"""Words, shingles and the reading of documents, shared by the text operators.

A word is a run of characters other than space and the control characters
09-0D, which is how `bytes.split` cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xBF58476D1CE4E5B9)
_MIX_C = np.uint64(0x94D049BB133111EB)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words, 0 for NULL; runs in the JVM."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_B
    h = (h ^ (h >> np.uint64(27))) * _MIX_C
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, after lower-casing A-Z."""
    words = text.encode().translate(LOWER).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The distinct n-word shingles as sorted 64-bit hashes.

    Fewer than n words form one shingle together; no words, none.
    """
    if not len(words):
        return words
    n = min(n, len(words))
    h = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        h = mix(h * _MIX_A + words[k : k + len(h)])
    return np.unique(h)

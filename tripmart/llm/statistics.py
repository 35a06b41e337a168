"""Surface statistics of whole texts, computed in one pass over Arrow batches.

They describe how a text is built (words, lines, symbols, repetition), never
what it says, and feed both the quality rules and the quality classifier.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

SYMBOLS = "#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MARKS = b"!?.,;:"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "words",
    "mean_word_chars",
    "words_per_line",
    "symbol_share",
    "duplicate_line_share",
    "repeated_word_share",
    "distinct_word_share",
    "upper_case_share",
    "digit_share",
    "mark_share",
)
_ROW = StructType([StructField(c, LongType()) for c in COUNTS] + [StructField(f, DoubleType()) for f in FEATURES])


def repeated_words(words: list[bytes]) -> int:
    """Words inside a 3-word window that occurs twice or more in the text, its first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure(text: str) -> tuple:
    """The counts and features of one text; shares of nothing are 0."""
    raw = text.encode()
    words = raw.split()
    n_words, word_bytes = len(words), sum(map(len, words))
    word_chars = len(text) - (len(raw) - word_bytes)
    n_symbols = sum(text.count(s) for s in SYMBOLS)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n_dup_lines = len(lines) - len(set(lines))
    n_repeat = repeated_words(words)
    chars, some = max(word_chars, 1), max(n_words, 1)
    without = lambda drop: (len(raw) - len(raw.translate(None, drop))) / chars
    return (
        n_words,
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat,
        float(n_words),
        word_chars / some,
        n_words / max(len(lines), 1),
        n_symbols / chars,
        n_dup_lines / max(len(lines), 1),
        n_repeat / some,
        len(set(words)) / some,
        without(_UPPER),
        without(_DIGITS),
        without(_MARKS),
    )


@F.pandas_udf(_ROW)
def _statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=[*COUNTS, *FEATURES])


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the five counts and the ten features. A NULL text counts as empty."""
    measured = docs.select(F.col(id_column), _statistics(F.coalesce(text_column, F.lit(""))).alias("s"))
    return measured.select(id_column, "s.*")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, limit: int, id_column: str = "doc_id", text_column: str = "text"
) -> pd.DataFrame:
    """Statistics and label of at most `limit` labelled documents, the same ones in every run.

    Only the sampled documents' texts are measured. The sample follows a hash of
    the id, so it mixes sources whatever order the rows are stored in.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column))
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64(id_column), id_column)
        .limit(limit)
    )
    texts = docs.select(id_column, F.coalesce(text_column, F.lit("")).alias("text"))
    return (
        texts.join(F.broadcast(chosen), id_column)
        .select(id_column, "label", _statistics("text").alias("s"))
        .select(id_column, "label", "s.*")
        .toPandas()
        .sort_values(id_column, ignore_index=True)
    )

"""From raw documents to token shards, in five stages that each apply one operator of tripmart.llm.

Every stage takes (spark, docs, folder), works on all documents that the stage
before it kept, and returns documents with the same columns; the last one returns
the index of the token shards. `run` applies them in turn and stores each result,
so a lost executor costs at most the stage that was running.

Ids may be missing or repeat, and further columns may have any name: stages that drop
documents decide on each row by itself. NULL and empty texts hold no benchmark item and
are no copies of each other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontamination import leaked_items
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.quality import quality_score, train_quality_model
from tripmart.llm.queries import TRAINING_ROWS
from tripmart.llm.source_mix import take_documents
from tripmart.llm.text import read_table
from tripmart.llm.token_shards import token_documents, write_token_shards
from tripmart.session import ScratchTables, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose probability of good quality is at least 0.3."""
    model = train_quality_model(docs, read_table(spark, folder, "labels"), TRAINING_ROWS)
    return docs.where(quality_score(model, F.col("text")) >= 0.3)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents (doc) with a number for each row, and their text; stored, so that the numbers stay."""
    doc = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), doc), "numbered")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(dropped.select("row"), "row", "left_anti").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its 5-word shingles, repeated rows included."""
    rows = _numbered(docs)
    found = near_duplicates(rows.select("row", "doc.text"), id_column="row")
    return _without(rows, found.where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold 80% of a benchmark item."""
    rows = _numbered(docs)
    return _without(rows, leaked_items(rows.select("row", "doc.text"), read_table(spark, folder, "benchmark"), id_column="row"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source in proportion to its weight; a document taken repeatedly has several rows.

    Rows without words are left out.
    """
    return take_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token shards and return each document's place in them."""
    scratch = ScratchTables(spark, "pipeline-tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_shards(docs, scratch.root, tokenizer, end_id=2, by_word=True)
    return token_documents(spark, scratch.root)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("token shards", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the place of each document in the token shards."""
    scratch = ScratchTables(spark, "pipeline")
    docs = read_table(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, folder), f"stage-{k}")
        if k:
            scratch.drop(f"stage-{k - 1}")
    return docs

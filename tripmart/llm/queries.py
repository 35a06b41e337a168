"""The text operators applied to the tables of a folder, whole and with production settings.

Each function takes (spark, folder) and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import decision_list
from tripmart.llm.decontamination import leaked_items
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.personal_data import EMAIL, KINDS, personal_data, span_text
from tripmart.llm.phrases import collocations
from tripmart.llm.quality import quality_score, train_quality_model
from tripmart.llm.repeated_passages import remove_repeats
from tripmart.llm.secret_scan import scan_secrets
from tripmart.llm.shard_tree import shard_documents
from tripmart.llm.source_mix import mix_sources
from tripmart.llm.statistics import FEATURES, labelled_sample, text_statistics
from tripmart.llm.text import read_table
from tripmart.llm.token_shards import token_documents, write_token_shards
from tripmart.session import ScratchTables

#: Labelled documents that the rules and models are fitted on at most.
TRAINING_ROWS = 20_000


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, the fixed base rule and the verdict of the learned rules.

    base_failed: fewer than 50 words, or over half of the words repeat in 3-word
    windows. rule is the number of the learned rule that rejects the document.
    """
    docs = read_table(spark, folder, "documents")
    sample = labelled_sample(docs, read_table(spark, folder, "labels"), "quality", TRAINING_ROWS)
    rules = decision_list.learn_rules(sample, sample["label"] == 0, list(FEATURES))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return text_statistics(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & decision_list.rule_number(rules).isNull()).alias("kept"),
        decision_list.rule_number(rules).alias("rule"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality, from a model that never sees a fifth of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = train_quality_model(docs, read_table(spark, folder, "labels").where(~held_out), TRAINING_ROWS)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from binary shards."""
    scratch = ScratchTables(spark, "token-shards")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_shards(read_table(spark, folder, "documents"), scratch.root, tokenizer, end_id=2, by_word=True)
    return token_documents(spark, scratch.root)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mix_sources(read_table(spark, folder, "documents")).drop("source", "shards", "shard_words")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their 2-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2, similarity=0.8)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 40 equal shards, decided by its id and the number of shards."""
    placed = shard_documents(read_table(spark, folder, "documents"), [1.0] * 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by strict kind, and all places as text.

    base_sha256 is the checksum of the strict kinds' places alone.
    """
    found = personal_data(read_table(spark, folder, "documents"))
    strict = F.filter("spans", lambda s: s["kind"] < 4)
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])),
        F.sha2(span_text(strict), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


def clear_secrets() -> Column:
    """1 for findings that are clearly secrets, 0 for clearly harmless ones, NULL for the others.

    Secrets are addresses with a password in them and what is assigned to a credential
    word, unless it is a bare word as in running text. Plain e-mail addresses, plain numbers
    and words among words are harmless, but never after a credential word.
    """
    named = (F.col("credential_word") == 1) & (F.col("assigned") == 1)
    bare_word = (F.col("quoted") == 0) & F.col("value").rlike(r"^\p{L}+$")
    plain = F.col("value").rlike(rf"^(?:{EMAIL}|[0-9.:+-]+)[.:]*$")
    harmless = plain | ((F.col("between_words") == 1) & (F.col("digits") < 0.2))
    secret = (F.col("password_url") == 1) | (named & ~bare_word)
    return F.when(secret, 1).when(harmless & (F.col("credential_word") == 0), 0)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Strings that may be secrets, one row each, with the forest's verdict.

    The folder holds no reviewed findings, so the clear cases stand in for them. The
    forest decides the rest.
    """
    return scan_secrets(read_table(spark, folder, "documents"), clear_secrets())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"), length=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language, one row each."""
    return collocations(read_table(spark, folder, "documents"))

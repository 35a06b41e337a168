"""Secret scan with a random forest that removes false positives, in DataFrame functions and Spark's own ML.

Every long unbroken string with a digit is a finding: keys and tokens, but also
file names, numbers, addresses and identifiers. So is whatever is assigned to a
credential word, as passwords can be short, without digits or full of punctuation,
and an address that holds a password. A random forest trained on
labelled findings tells them apart by what a reviewer looks at: length, how often
the kind of character changes, how much of it is dictionary words, whether it is
part of a path, and the words next to it. The dictionary is made of the words that
occur most often around findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.spans import find_spans
from tripmart.session import ScratchTables

#: Words that introduce a credential.
CREDENTIAL_WORDS = ("access", "api", "apikey", "auth", "bearer", "credential", "key", "passwd", "password", "pwd", "secret", "token")

#: A credential word, also at the end of a name such as DB_PASSWORD or authToken.
CREDENTIAL_NAME = (
    f"(?:(?<![A-Za-z])(?i:{'|'.join(CREDENTIAL_WORDS)})|(?<=[a-z0-9])(?:{'|'.join(w.title() for w in CREDENTIAL_WORDS)}))"
)

# Lookbehinds need a limit, so at most 16 blanks stand on either side of the sign.
_ASSIGNED = CREDENTIAL_NAME + r"[\"'`\]]{0,2}[ \t]{0,16}[:=]{1,3}>?[ \t]{0,16}"

# Where a value without quotes starts, and each of its further characters.
_BARE = r"(?![.,;)}\]\"'`]{0,4}(?:\s|$))\S"
_BARE_START = r"(?![=:>\"'`]|//)" + _BARE

#: What is assigned to a credential word: all between quotes, or else up to white space, without closing punctuation.
CREDENTIAL_VALUE = (
    r"(?<=[:=>\x20\t\"'`])(?<=[:=]>?[ \t]{0,16}[\"'`]?)(?:"
    + "|".join(f"(?<={_ASSIGNED}{q})[^{q}\\r\\n]++(?={q})" for q in "\"'`")
    + f"|(?<={_ASSIGNED}[\"'`]?)"
    + f"{_BARE_START}(?:{_BARE})*+)"
)

#: An address with a user and a password in it.
PASSWORD_URL = r"(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]{0,20}+://[^\s/:@\"'`]{0,200}+:[^\s/@\"'`]{1,200}+@[^\s\"'`<>]++"

_RUN = "[A-Za-z0-9_+/=.@:-]"
_HAS_DIGIT = "(?=[A-Za-z_+/=.@:-]*+[0-9])"
_NAME = "[A-Za-z_][A-Za-z0-9_.-]{0,60}="

#: A run of at least 16 of these characters, a digit among them. Of name=value only the value is taken, if it is a
#: finding by itself, so that the name counts as the text before it.
LONG_RUN = (
    f"(?:(?<!{_RUN})|(?<==)(?<=(?<!{_RUN}){_NAME})){_HAS_DIGIT}(?={_RUN}{{16}})"
    f"(?!{_NAME}{_HAS_DIGIT}{_RUN}{{16}})(?![A-Za-z0-9_.-]{{0,60}}?{CREDENTIAL_NAME}[:=]{{1,3}}+>?{_BARE_START}){_RUN}++"
)

FINDING = f"{CREDENTIAL_VALUE}|{PASSWORD_URL}|{LONG_RUN}"

#: Every text with a finding matches this quick test.
MARKER = f"[A-Za-z0-9_+/=.@:-]{{16}}|://|(?i:{'|'.join(CREDENTIAL_WORDS)})[\"'`\\]]{{0,2}}[ \\t]{{0,16}}[:=]"

DICTIONARY_WORDS = 2000

FEATURES = (
    "length",
    "transitions",
    "letters",
    "digits",
    "hexadecimal",
    "dictionary_share",
    "in_path",
    "credential_word",
    "assigned",
    "quoted",
    "between_words",
    "password_url",
)


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per finding: id, start, end (code points, end exclusive), value, before and after."""
    text = F.coalesce(text_column, F.lit(""))
    spans = F.when(text.rlike(MARKER), find_spans(text, FINDING, lambda v: F.lit(True)))
    return docs.select(F.col(id_column).alias("id"), F.explode(spans).alias("s")).select("id", "s.*")


def common_words(findings: DataFrame, limit: int = DICTIONARY_WORDS) -> list[str]:
    """The words of three letters or more that occur most often next to findings, at most `limit` of them."""
    around = F.lower(F.concat_ws(" ", "before", "after"))
    words = findings.select(F.explode(F.regexp_extract_all(around, F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    ranked = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(limit)
    return [row["word"] for row in ranked.collect()]


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's features to findings."""
    value, before, after = F.col("value"), F.lower("before"), F.col("after")
    length = F.length(value)
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    switches = r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"
    pieces = F.regexp_extract_all(F.lower(value), F.lit(r"[a-z]{3,}"), F.lit(0))
    known = F.filter(pieces, lambda p: p.isin(dictionary)) if dictionary else F.array().cast("array<string>")
    last_words = F.slice(F.concat(F.array(F.lit(""), F.lit("")), F.regexp_extract_all(before, F.lit(r"\p{L}+"), F.lit(0))), -2, 2)
    columns: dict[str, Column] = {
        "length": length,
        "transitions": share(switches),
        "letters": share("[A-Za-z]"),
        "digits": share("[0-9]"),
        "hexadecimal": value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"),
        "dictionary_share": F.length(F.array_join(known, "")) / length,
        "in_path": value.rlike("[a-z]/[a-z]|[.][a-z]{2,4}$|@"),
        "credential_word": F.arrays_overlap(last_words, F.array(*map(F.lit, CREDENTIAL_WORDS)))
        | F.col("before").rlike(_ASSIGNED + "[\"'`]?$"),
        "assigned": before.rlike("[:=]>?\\s*[\"'`]?$"),
        "quoted": before.rlike("[\"'`]$") & after.rlike("^[\"'`]"),
        "between_words": before.rlike(r"\p{L}[.,]?\s$") & after.rlike(r"^\s\p{L}"),
        "password_url": value.rlike(r"://[^\s/:@]*:[^\s/@]+@"),
    }
    return findings.withColumns({name: c.cast("double") for name, c in columns.items()})


def train_forest(labelled: DataFrame, limit: int = 20_000, trees: int = 20, depth: int = 6) -> PipelineModel:
    """Fit on at most `limit` findings with features and a 0/1 `label`, the same ones in every run."""
    sample = labelled.where("label IS NOT NULL").orderBy(F.xxhash64("value", "id", "start"), "id", "start").limit(limit)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7)
    return Pipeline(stages=[assembler, forest]).fit(sample.withColumn("label", F.col("label").cast("double")))


def scan_secrets(
    docs: DataFrame,
    label: Column,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per finding: id, start, end, score and secret.

    `label` marks a finding as a secret (1), a false positive (0) or not reviewed
    (NULL), from its columns value, before and after and its features. score is the
    forest's probability and secret whether it reaches the threshold. The value
    itself is left out. If the labels are not of both kinds there is nothing to
    learn, and every finding stays, with a NULL score. NULL and empty texts have none.
    """
    scratch = ScratchTables(docs.sparkSession, "secret-scan")
    found = scratch.store(find_candidates(docs, id_column, text_column), "findings")
    rows = with_features(found, common_words(found)).withColumn("label", label)
    kinds = {row["label"] for row in rows.select("label").where("label IS NOT NULL").distinct().collect()}
    score = F.lit(None).cast("double")
    if len(kinds) == 2:
        rows = train_forest(rows).transform(rows)
        score = vector_to_array("probability")[1]
    return rows.select(
        F.col("id").alias(id_column), "start", "end", score.alias("score"), F.coalesce(score >= threshold, F.lit(True)).alias("secret")
    )

"""Personal data by weak supervision, in DataFrame functions throughout.

Emails, IP addresses, payment cards and phone numbers have formats strict enough
to be taken as they are. Other long numbers, also in groups or with letters, may be
account, customer or identity numbers, or mere quantities, and no labelled examples
exist. So several labelers vote on each: its form, a gazetteer of words that announce such numbers or
quantities, and the text around it. Expectation-maximisation estimates how
reliable each labeler is from how they agree over the whole corpus, and a
logistic span classifier is trained on the resulting probabilities. What it
accepts is reported as kind `number`.

Only counts of vote patterns, at most a few hundred rows, leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.spans import find_spans, in_blocks, let, overlaps_any
from tripmart.session import ScratchTables

KINDS = ("email", "ip", "card", "phone", "number")

# Each pattern starts where a run of its characters starts (or the last match ended) and never gives characters
# back: the same matches as a backtracking search, in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Long numbers and identifiers: plain, as an IBAN in groups, with letters, with an area code in brackets, or in groups
# joined by hyphens or spaces. A run of seven digits is never joined to others by a space, and more than nine short
# groups are a row of a table. All counts are limited, so that the search takes linear time.
_FORMS = (
    r"[0-9]{7,19}+",
    r"[A-Z]{2}[0-9]{2}(?:\x20[0-9A-Z]{4})(?:\x20(?=[A-Z]{0,3}[0-9]|[A-Z]{4}\x20[A-Z]{0,3}[0-9])[0-9A-Z]{4}){1,6}(?:\x20(?=[A-Z]{0,2}[0-9])[0-9A-Z]{1,3})?",
    r"[0-9A-Za-z]{7,34}+",
    r"(?:\+?[0-9]{1,3}[\x20-]?)?\([0-9]{1,5}\)[\x20-]?[0-9]{1,9}(?:[\x20-][0-9]{1,6}){0,5}",
    r"\+?[0-9]{1,9}(?:-[0-9]{1,9}){1,6}(?:-[A-Za-z])?",
    r"(?<![^0-9][0-9]{1,6}\x20)\+?[0-9]{1,6}(?:\x20[0-9]{1,6}){1,8}(?!\x20[0-9]{1,6}(?![0-9]))",
)
NUMBER = (
    r"(?<![0-9A-Za-z.,+_-])(?=[A-Za-z]{0,16}+[0-9]|[+(][0-9(])(?:"
    + "|".join(f"{form}(?![0-9A-Za-z_-])" for form in _FORMS)
    + ")"
)

#: Words that announce a number as personal, and words that make it a quantity, in English, German, French and Spanish.
PERSONAL_WORDS = (
    "account", "id", "iban", "passport", "phone", "ssn", "tel", "ausweis", "konto", "telefon",
    "compte", "passeport", "téléphone", "cuenta", "dni", "pasaporte", "teléfono",
)
QUANTITY_WORDS = (
    "about", "copies", "total", "units", "usd", "eur", "etwa", "gesamt", "stück",
    "environ", "exemplaires", "cerca", "ejemplares", "unidades",
)

LABELERS = ("format", "gazetteer", "context", "variety")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The checksum of payment card numbers."""

    def add(total: Column, k: Column) -> Column:
        d = F.substring(digits, F.length(digits) - k, F.lit(1)).cast("int")
        doubled = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when(k % 2 == 1, doubled).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _is_ip(value: Column) -> Column:
    # Leading zeros do not count, and a part of more than three other digits is above 255 in any case.
    part = lambda x: F.regexp_replace(x, "^0+(?=[0-9])", "")
    return F.forall(F.split(value, r"\."), lambda x: (F.length(part(x)) <= 3) & (F.left(part(x), F.lit(3)).cast("int") <= 255))


def _is_card(value: Column) -> Column:
    n = F.length(_digits(value))
    return F.when((n >= 14) & (n <= 19), passes_luhn(_digits(value))).otherwise(F.lit(False))


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def _compact(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _is_number(value: Column) -> Column:
    """At least 7 digits, or an identifier with letters: in capitals with 3 digits, or half of it digits."""
    digits, n = F.length(_digits(value)), F.length(_compact(value))
    identifier = (n >= 7) & (digits >= 3) & (~value.rlike("[a-z]") | (2 * digits >= n))
    return F.when(value.rlike("[A-Za-z]"), identifier).otherwise(digits.between(7, 19))


def _votes(span: Column) -> dict[str, Column]:
    """1 personal, -1 not, 0 no opinion, from each labeler."""
    value, before, after = span["value"], F.lower(span["before"]), F.lower(span["after"])
    last_words = F.slice(F.concat(F.array(F.lit(""), F.lit("")), F.split(F.trim(before), r"[\s:=#(]+")), -2, 2)
    next_word = F.element_at(F.split(F.ltrim(after), r"[\s.,;)]+"), 1)
    listed = lambda words: F.arrays_overlap(last_words, F.array(*map(F.lit, words)))
    compact = _compact(value)
    n = F.length(compact)
    date = "^(?:(?:19|20)[0-9]{2}(?:[ -][0-9]{1,2}){2}|(?:[0-9]{1,2}[ -]){2}(?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}[ -](?:19|20)[0-9]{2})$"
    thousands = "^[0-9]{1,3}(?: [0-9]{3})+$"
    return {
        "format": F.when(value.rlike(f"{date}|{thousands}"), -1)
        .when(n.isin(8, 9, 10, 11) | compact.rlike("^[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30}$"), 1)
        .when((n == 7) | value.rlike("[A-Za-z]"), -1)
        .otherwise(0),
        "gazetteer": F.when(listed(PERSONAL_WORDS), 1)
        .when(listed(QUANTITY_WORDS) | next_word.isin(*QUANTITY_WORDS), -1)
        .otherwise(0),
        "context": F.when(before.rlike(r"[0-9][^\p{L}]*$") | after.rlike(r"^[^\p{L}]*[0-9]"), -1)
        .when(before.rlike(r"\p{L}[.,:]?\s+$") | after.rlike(r"^\s+\p{L}"), 1)
        .otherwise(0),
        "variety": F.when(F.size(F.array_distinct(F.split(compact, ""))) >= 5, 1)
        .when(compact.rlike(r"000$|^(.)\1+$"), -1)
        .otherwise(0),
    }


def label_probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability by expectation-maximisation.

    votes: a row for each pattern, with entries -1, 0 and 1; counts: how often it
    occurs. Returns the probability that a span with that pattern is personal, and
    how often each labeler gives each vote to spans that are not, and that are.
    """
    p = 1 / (1 + np.exp(-votes.sum(1).astype(float)))
    rates = np.full((2, votes.shape[1], 3), 1 / 3)
    for _ in range(rounds):
        odds = np.zeros(len(votes))
        share = (counts @ p + 1) / (counts.sum() + 2)
        for k in range(votes.shape[1]):
            for y, w in ((0, counts * (1 - p)), (1, counts * p)):
                seen = np.bincount(votes[:, k] + 1, w, 3) + 1 + np.array([not y, 0, y])
                rates[y, k] = seen / seen.sum()
            odds += np.log(rates[1, k, votes[:, k] + 1] / rates[0, k, votes[:, k] + 1])
        p = 1 / (1 + np.exp(-(odds + np.log(share / (1 - share)))))
    return p, rates


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights of each labeler's votes for and against, and an intercept."""

    weights: dict[str, tuple[float, float]]
    intercept: float

    @classmethod
    def train(cls, votes: np.ndarray, counts: np.ndarray, target: np.ndarray, ridge: float = 1.0) -> SpanClassifier:
        """Newton's method on pattern counts, with probabilities as targets."""
        x = np.column_stack([np.ones(len(votes)), votes == 1, votes == -1]).astype(float)
        w = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ w))
            gradient = x.T @ (counts * (target - p)) - ridge * w
            w += np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + ridge * np.eye(len(w)), gradient)
        n = votes.shape[1]
        return cls({name: (float(w[1 + k]), float(w[1 + n + k])) for k, name in enumerate(LABELERS)}, float(w[0]))

    def accepts(self, span: Column) -> Column:
        total = F.lit(self.intercept)
        for name, (yes, no) in self.weights.items():
            total = total + F.when(span[name] == 1, yes).when(span[name] == -1, no).otherwise(0.0)
        return total > 0


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id and spans, an array of (start, kind, end) in order of start, then kind.

    kind is the position in KINDS; start and end count code points, end exclusive.
    Every match of a strict format is kept, also where two kinds overlap; a `number`
    never overlaps them. A NULL or empty text has no spans.
    """
    text = F.coalesce(text_column, F.lit(""))
    scratch = ScratchTables(docs.sparkSession, "personal-data")

    def spans(kind: int, marker: str, pattern: str, accept) -> Column:
        none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
        found = F.transform(
            find_spans(F.col("text"), pattern, accept),
            lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")),
        )
        return F.when(F.col("text").rlike(marker), found).otherwise(none)

    def candidate(s: Column) -> Column:
        votes = [v.alias(name) for name, v in _votes(s).items()]
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), *votes)

    strict = F.concat(
        spans(0, "@", EMAIL, lambda v: F.lit(True)),
        spans(1, r"[0-9]\.[0-9]", IP, _is_ip),
        spans(2, "[0-9]{2}|[0-9][ -][0-9]", CARD, _is_card),
        spans(3, r"\+[0-9]", PHONE, _is_phone),
    )
    numbers = F.when(
        F.col("text").rlike("[0-9A-Za-z ()-]{6}[0-9]|[0-9][0-9A-Za-z ()-]{6}"),
        F.transform(find_spans(F.col("text"), NUMBER, _is_number), candidate),
    )
    found = docs.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id", strict.alias("strict"), numbers.alias("numbers")
    )
    free = let(in_blocks(F.col("strict")), lambda blocks: F.filter("numbers", lambda n: ~overlaps_any(n, blocks)))
    found = scratch.store(found.select("id", "strict", F.when(F.size("numbers") > 0, free).alias("numbers")), "spans")

    patterns = found.select(F.explode("numbers").alias("n")).groupBy(*(f"n.{k}" for k in LABELERS)).count().collect()
    accepted = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    if patterns:
        table = np.array([[row[k] for k in range(len(LABELERS) + 1)] for row in sorted(patterns)])
        votes, counts = table[:, :-1], table[:, -1].astype(float)
        classifier = SpanClassifier.train(votes, counts, label_probabilities(votes, counts)[0])
        accepted = F.transform(
            F.filter("numbers", classifier.accepts),
            lambda n: F.struct(n["start"].alias("start"), F.lit(4).alias("kind"), n["end"].alias("end")),
        )
    every = F.concat("strict", F.coalesce(accepted, F.array().cast("array<struct<start:int,kind:int,end:int>>")))
    return found.select(F.col("id").alias(id_column), F.array_sort(every).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")

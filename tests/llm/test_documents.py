"""The text operators on small made-up documents, against plain statements of their results."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm import brute_force
from tripmart.llm import additive_model, decision_list, personal_data, source_mix
from tripmart.llm import near_duplicates as near_duplicates_module
from tripmart.llm.decontamination import leaked_items
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.perfect_hash import PerfectHash
from tripmart.llm.queries import clear_secrets
from tripmart.llm.repeated_passages import remove_repeats
from tripmart.llm.secret_scan import find_candidates, scan_secrets, with_features
from tripmart.llm.shard_tree import shard_documents
from tripmart.llm.statistics import text_statistics
from tripmart.llm.suffix_array import common_prefixes, suffix_array
from tripmart.llm.token_shards import Encoder, read_tokens, token_documents, write_token_shards

RANDOM = random.Random(3)
VOCABULARY = ["the", "of", "And", "river", "straße", "año", "blue", "stone", "winter", "a", "light", "from"] + [f"w{k}" for k in range(90)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


def edited(text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[RANDOM.randrange(len(words))] = f"new{RANDOM.randrange(999)}"
    return " ".join(words)


BASE, PASSAGE = prose(150), prose(120)
#: Copies, near copies, shared passages, and odd texts: NULL, empty, blanks, one word, very long, repetitive.
TEXTS = [
    None, "", " \t\n", "word", "word", "two words", "Two Words", BASE, BASE, BASE.upper(),
    *(edited(BASE, k) for k in range(1, 14)),
    *(f"{prose(20)} {PASSAGE} {prose(25)}" for _ in range(4)),
    "ab" * 700, "ab" * 300 + "c" + "ab" * 300, "x" * 900, prose(6000), "\n".join([prose(12)] * 3 + [prose(9)]),
    "a  b\xa0c\x0bd #$% <tag>", "a b a b a b c\nd\nd \nd",
]
DOCS = dict(enumerate(TEXTS, 100))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, f"src{k % 3}" if k % 7 else None, 1) for k, t in DOCS.items()]
    # `id`, `size` and `value` are also names that the operators use inside.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id int").withColumns(
        {"size": F.lit("x"), "value": F.lit(2)}
    )


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(docs, empty, words):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words).collect()}
    assert found == brute_force.near_duplicates(DOCS, words)
    assert near_duplicates(empty, words).count() == 0


def test_copies_of_one_original_are_not_all_compared(spark, monkeypatch):
    """60 edited copies, made up for the test, are each like the original but hardly like each other."""
    words = [f"word{k}" for k in range(400)]
    copies = [" ".join("new" if k % 60 == i and k > 59 else w for k, w in enumerate(words)) for i in range(60)]
    rows = list(enumerate([*copies[:30], " ".join(words), *copies[30:]]))
    compared, compare = [], near_duplicates_module._compared

    def counted(pairs, *args):
        compared.append(pairs.count())
        return compare(pairs, *args)

    monkeypatch.setattr(near_duplicates_module, "_compared", counted)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}
    assert sum(compared) <= 4 * len(rows)


def test_pairs_come_out_of_one_shared_posting(spark):
    sketch = {c: 5 for c in near_duplicates_module._SKETCH}
    rows = [
        {"value": value, "id": k, "component": min(k, 3), "largest": 3, "posted": [7, 8, 9], **sketch}
        for value in (7, 8, 9)
        for k in range(1, 6)
    ]
    pairs = near_duplicates_module._pairs_apart(spark.createDataFrame(rows), 15, 0.8)
    assert sorted(tuple(r) for r in pairs.collect()) == [(1, 2), (1, 3), (1, 4), (1, 5), (2, 3), (2, 4), (2, 5)]


def test_only_texts_of_pairs_are_moved(spark, docs):
    pairs = spark.createDataFrame([(1, 2)], "a long, b long")
    compared = near_duplicates_module._compared(pairs, docs.selectExpr("doc_id AS id", "text"), 2)
    assert "LeftSemi, BuildRight" in compared._jdf.queryExecution().executedPlan().toString()


def test_repeated_passages(docs, empty):
    rows = remove_repeats(docs, length=400).collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows}
    assert found == brute_force.repeated_bytes(DOCS, 400)
    assert remove_repeats(empty).count() == 0


def test_crowded_anchors_are_counted_window_by_window(docs, monkeypatch):
    monkeypatch.setattr("tripmart.llm.repeated_passages.SHARD_RUNS", 1)
    found = {r.doc_id: r.n_removed for r in remove_repeats(docs, length=400).collect()}
    assert found == {k: v[1] for k, v in brute_force.repeated_bytes(DOCS, 400).items()}


def test_suffix_array():
    for _ in range(300):
        s = [RANDOM.randint(1, 3) for _ in range(RANDOM.randrange(30))] + [0]
        order = suffix_array(np.array(s))
        assert order.tolist() == sorted(range(len(s)), key=lambda k: s[k:])
        before, common = common_prefixes(np.array(s), order)
        for i, j in zip(order[1:].tolist(), order[:-1].tolist()):
            assert before[i] == j and common[i] == len(os.path.commonprefix([s[i:], s[j:]]))


def test_leaked_items(spark, docs, empty):
    words = PASSAGE.split()
    items = {0: " ".join(words[5:40]), 1: edited(" ".join(words[50:90]), 1), 2: prose(30), 3: "of the", 4: None, 5: "WORD", None: " ".join(words[60:99]), 6: " "}
    benchmark = spark.createDataFrame([*items.items(), (0, items[0])], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_items(docs, benchmark).collect()}
    assert found == brute_force.leaks(DOCS, items) and len(found) >= 8
    assert leaked_items(empty, benchmark).count() == leaked_items(docs, benchmark.where("false")).count() == 0


def test_statistics(docs):
    found = {r[0]: tuple(r[1:6]) for r in text_statistics(docs).collect()}
    assert found == {k: brute_force.statistics(t) for k, t in DOCS.items()}


def _labelled(n: int) -> tuple[pd.DataFrame, np.ndarray]:
    x = np.random.default_rng(n).random((n, 3))
    return pd.DataFrame(x, columns=["a", "b", "c"]), (x[:, 0] > 0.8) | ((x[:, 1] < 0.2) & (x[:, 2] < 0.5))


def test_rules_and_classifier_on_held_out_rows():
    rows, bad = _labelled(4000)
    new, expected = _labelled(1000)
    rules = decision_list.learn_rules(rows, bad, ["a", "b", "c"])
    assert np.mean(np.any([r.holds(new) for r in rules], axis=0) == expected) > 0.95
    assert decision_list.learn_rules(rows, bad & False, ["a"]) == decision_list.learn_rules(rows[:0], bad[:0], ["a"]) == []
    model = additive_model.fit(rows.to_numpy(), ~bad, ["a", "b", "c"])
    assert np.mean((model.score(new.to_numpy()) < 0.5) == expected) > 0.95
    assert additive_model.fit(np.empty((0, 3)), np.empty(0), ["a", "b", "c"]).score(np.zeros((1, 3))) == 0.5


def test_token_shards_round_trip(spark, docs, scratch_dir, monkeypatch):
    monkeypatch.setattr("tripmart.llm.token_shards.SHARD_TOKENS", 500)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, at = Tokenizer.from_file(file), 0
    expected, tokens = {}, {}
    for k, text in DOCS.items():
        tokens[k] = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[k] = at, len(tokens[k]), zlib.crc32(np.array(tokens[k], "<u4").tobytes())
        at += len(tokens[k])
    for by_word in (True, False):
        path = f"{scratch_dir}/{by_word}"
        write_token_shards(docs, path, file, end_id=2, by_word=by_word)
        assert {r[0]: tuple(r[1:]) for r in token_documents(spark, path).collect()} == expected
    found = {r.doc_id: r.tokens for r in read_tokens(spark, path, [100, 107, 131, 99, 5000]).collect()}
    assert found == {k: tokens[k] for k in (100, 107, 131)}


def test_new_words_reach_the_tokenizer_in_few_texts():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, sent = Tokenizer.from_file(file), []

    class Counting:
        def __getattr__(self, name):
            return lambda texts, **options: sent.extend(texts) or getattr(plain, name)(texts, **options)

    encoder = Encoder(plain.to_str(), by_word=True)
    encoder.tokenizer = Counting()
    texts = ["", " \t", " ".join(f"don't{k}é, İ{k}" for k in range(1000)), "don't7é,\nÅ \x1fx\x1c y\x85z"]
    expected = [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(found, "<u4").tolist() for found in encoder.encode(texts)] == expected
    assert len(sent) < 20


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 5000, dtype=np.uint64))
    built = PerfectHash.build(keys)
    assert sorted(built.slots(keys)) == list(range(len(keys)))
    stored = PerfectHash(built.sizes, built.words, built.before)
    assert (stored.slots(keys[::7]) == built.slots(keys)[::7]).all()
    assert len(PerfectHash.build(keys[:0]).slots(keys[:0])) == 0


def test_source_mix(docs, empty):
    rows = source_mix.mix_sources(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {k: brute_force.statistics(t)[0] for k, t in DOCS.items()}
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * source_mix.BLOCK_WORDS
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_sources(docs).collect()))
    assert source_mix.mix_sources(empty).count() == 0
    assert source_mix.take_documents(docs).columns == docs.columns


def test_rare_sources_of_short_texts_meet_their_targets(spark):
    common = [(k, "w " * 50, f"common{k % 2}") for k in range(3000)]
    rare = [(3000 + k, "w " * 10, "rare") for k in range(8)] + [(3100, "w w w", "single"), (3101, "w " * 7, None)]
    docs = spark.createDataFrame(common + rare, "doc_id long, text string, source string")
    totals = source_mix.mix_sources(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 1 for r in totals.collect())
    times = {r.doc_id: r["count"] for r in source_mix.take_documents(docs).where("doc_id >= 3000").groupBy("doc_id").count().collect()}
    assert times == {k: 3 for k, _, _ in rare}


def test_apportionment_follows_the_highest_quotients():
    targets = np.array([53.0, 24.0, 23.0, 0.0])
    for seats in range(40):
        given = [0] * 4
        for _ in range(seats):
            given[max(range(4), key=lambda k: targets[k] / (2 * given[k] + 1))] += 1
        assert source_mix.apportion(targets, seats).tolist() == given


def test_shard_quotas_are_stretches_of_one_apportionment(spark):
    targets, shards = np.array([9000.0, 5000.0, 1985.0, 15.0]), 7
    blocks, given, expected = int(targets.sum()) // source_mix.BLOCK_WORDS, [0] * 4, []
    for k in range(shards):
        while sum(given) < blocks * (k + 1) // shards:
            given[max(range(4), key=lambda s: targets[s] / (2 * given[s] + 1))] += 1
        expected.append(list(given))
    assert source_mix.quota_ends(targets, shards).tolist() == expected
    # The mix follows them: whole blocks of each source in each shard, but for the few that settle a source.
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('w ', 20 + id % 9) AS text", "concat('s', least(id % 5, 2)) AS source")
    mixed = source_mix.mix_sources(docs, shards=shards)
    assert mixed.where("taken <> aggregate(shard_words, 0L, (a, b) -> a + b)").count() == 0
    totals = {r.source: r.target for r in mixed.select("source", "target").distinct().collect()}
    ends = source_mix.quota_ends(np.array([totals[s] for s in sorted(totals)]), shards)
    quotas = np.diff(ends, axis=0, prepend=0) * source_mix.BLOCK_WORDS
    parts = mixed.select("source", F.explode(F.arrays_zip("shards", "shard_words")).alias("p")).groupBy("source", "p.shards").agg(F.sum("p.shard_words").alias("n"))
    rows = parts.collect()
    assert len(rows) == quotas.size
    assert all(abs(r.n - quotas[r.shards, sorted(totals).index(r.source)]) <= 2 * source_mix.BLOCK_WORDS for r in rows)


def test_shards(spark, docs, empty):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    rows = shard_documents(many, [1.0] * 40).toPandas()
    slots = rows.groupby("shard")["slot"]
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) for _, s in slots)
    assert set(rows.loc[rows["shard"] != rows["grown_shard"], "grown_shard"]) == {40}
    assert shard_documents(docs, [1.0, 0.0, 3.0]).count() == len(DOCS) and shard_documents(empty, [1.0]).count() == 0


# Addresses, numbers and keys below are made up for the test.
def test_many_places_in_one_text(spark):
    """More matches than are placed together, with numbers between them and inside them."""
    text = " ".join(f"a{k}@b{k}.com, +49 30 {1000000 + k}" for k in range(600))
    found = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()["spans"]
    places = {(m.start(), 0, m.end()) for m in re.finditer(r"a\d+@\S+com", text)} | {(m.start(), 3, m.end()) for m in re.finditer(r"\+49 30 \d+", text)}
    assert {tuple(s) for s in found} == places and len(places) == 1200


PRIVATE = {
    1: "mail a.b@x.org, then _q@a.b_c@d.ee and @no or x@y", 2: "ip 10.0.0.255.1.2.3.4 and 999.1.1.1 or 01.2.3.4",
    3: "card 4111 1111 1111 1111 and 4111-1111-1111-1112 and 79927398713", 4: "call +1 (017) 555-7713 or +49 30 1234",
    5: "año \U0001f600 x@y.zz +1 2345678901", 6: None, 7: "", 8: "1" * 30000, 9: "a" * 30000 + "@b.cc", 10: "account 4929348385 here",
}


def test_personal_data(spark):
    docs = spark.createDataFrame(list(PRIVATE.items()), "doc_id long, text string")
    rows = personal_data.personal_data(docs).collect()
    strict = {r.doc_id: [tuple(s) for s in r.spans if s.kind < 4] for r in rows}
    assert strict == {k: brute_force.strict_spans(t) for k, t in PRIVATE.items()}
    assert personal_data.personal_data(docs.where("false")).count() == 0


# The numbers below are made up for the test.
IDENTIFIERS = {
    "her SSN 123-45-6789 is": "123-45-6789", "the IBAN DE89370400440532013000 is": "DE89370400440532013000",
    "the IBAN DE89 3704 0044 0532 0130 00 is": "DE89 3704 0044 0532 0130 00", "su DNI 12345678Z es": "12345678Z",
    "the passport C01X00T47 is": "C01X00T47", "my phone (555) 123-4567 is": "(555) 123-4567", "an account 4929348385 is": "4929348385",
    "about 10 000 000 copies": None, "on 2024-01-15 total": None, "total 7000000 units": None, "1 " * 9000: None, "A1-" * 9000: None,
}


def test_identifiers_in_groups_and_with_letters(spark):
    texts = list(IDENTIFIERS) * 10  # how far labelers can be trusted shows only over several texts
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == 4] for r in personal_data.personal_data(docs).collect()}
    assert found == {k: [v] if v else [] for k, v in enumerate(list(IDENTIFIERS.values()) * 10)}


def test_labeler_reliability_is_learned_from_agreement():
    rng = np.random.default_rng(0)
    truth = rng.random(20000) < 0.3
    votes = np.stack([np.where(rng.random(20000) < right, truth, ~truth) * 2 - 1 for right in (0.95, 0.9, 0.85, 0.5)], 1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    p, rates = personal_data.label_probabilities(patterns, counts.astype(float))
    assert rates[1, 0, 2] > 0.9 and abs(rates[1, 3, 2] - 0.5) < 0.1
    assert abs((p * counts).sum() / counts.sum() - 0.3) < 0.05


def test_secrets(spark):
    rng = random.Random(5)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    texts = [f'set token = "{key()}" now' for _ in range(40)] + [f"see report-{k}-final-version.pdf there" for k in range(40)]
    docs = spark.createDataFrame([*enumerate(texts), (98, None), (99, "")], "doc_id long, text string")
    label = F.when(F.col("id") % 2 == 0, F.col("credential_word").cast("int"))
    found = {r.doc_id: r.secret for r in scan_secrets(docs, label).collect()}
    assert found == {k: k < 40 for k in range(80)}
    assert all(r.secret for r in scan_secrets(docs, F.lit(None).cast("int")).collect())


# The credentials below are made up for the test.
CREDENTIALS = {
    'password = "hunter2024"': "hunter2024", "passwd: correcthorsebatterystaple.": "correcthorsebatterystaple",
    'password = "Tr0ub4dor&3xyzzyplugh"': "Tr0ub4dor&3xyzzyplugh", "{'authToken': 'a b'}": "a b", "pwd=x!": "x!",
    "see ftp://me:pa!ss@host/x now": "ftp://me:pa!ss@host/x", "key " + "= " + "z" * 30000: "z" * 30000, "the monkey: banana": None,
}


def test_values_of_credential_words_are_findings(spark):
    docs = spark.createDataFrame(list(enumerate(CREDENTIALS)), "doc_id long, text string")
    found = {r.id: r.value for r in find_candidates(docs).collect()}
    assert found == {k: v for k, v in enumerate(CREDENTIALS.values()) if v}


# The credentials and addresses below are made up for the test.
CLEAR_CASES = {
    "use postgres://app:s3cretPass@db.example.com/x here": ("postgres://app:s3cretPass@db.example.com/x", 1),
    "API_KEY=9f3bc2d17aa04be1": ("9f3bc2d17aa04be1", 1), "DB_PASSWORD=hunter2024 x": ("hunter2024", 1),
    "send Bearer eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiJhbm5hIn0.abcdefgh with it": ("eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiJhbm5hIn0.abcdefgh", None),
    "build=2f9c41aa07be55d1c3": ("2f9c41aa07be55d1c3", None), "ask anna.berg1970@example.org.": ("anna.berg1970@example.org.", 0),
    "see report-2-final-version.pdf there": ("report-2-final-version.pdf", 0), "at https://example.com/a1=b2": ("https://example.com/a1=b2", None),
}


def test_secrets_are_never_taught_as_harmless(spark):
    docs = spark.createDataFrame(list(enumerate(CLEAR_CASES)), "doc_id long, text string")
    rows = with_features(find_candidates(docs), []).withColumn("label", clear_secrets()).collect()
    assert {r.id: (r.value, r.label) for r in rows} == dict(enumerate(CLEAR_CASES.values()))

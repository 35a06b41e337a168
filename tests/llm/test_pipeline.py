"""Each stage of the corpus pipeline on made-up documents with missing and repeated ids and clashing column names."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline as pipeline

PICK = random.Random(4)
WORDS = [f"word{k}" for k in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, row int, doc string, copies int, id int"


def prose(n: int) -> str:
    return " ".join(PICK.choices(WORDS, k=n))


def documents(spark, rows):
    rest = ("x", 1, "y", 2, 3)
    return spark.createDataFrame([(k, t, "en", source, len(t or ""), *rest) for k, t, source in rows], SCHEMA).repartition(3)


def texts(df) -> Counter:
    assert ", ".join(f"{n} {t}" for n, t in df.dtypes) == SCHEMA.replace("long", "bigint")
    return Counter(r.text for r in df.collect())


def test_near_duplicates_leave_one_row_each(spark):
    base, other = prose(120), prose(80)
    near = base.rsplit(" ", 1)[0]
    rows = [(1, base, "a"), (1, base, "a"), (None, near, "a"), (None, None, "a"), (None, None, "a"), (2, "", "a"), (2, "", None), (1, other, "b")]
    left = texts(pipeline.drop_near_duplicates(spark, documents(spark, rows), ""))
    assert left.pop(base, 0) + left.pop(near, 0) == 1
    assert left == {None: 2, "": 2, other: 1}


def test_benchmark_leaks_go_by_row(spark, scratch_dir):
    item = prose(30)
    spark.createDataFrame([(None, item), (1, None)], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    clean = prose(60)
    rows = [(None, f"{prose(40)} {item} {prose(9)}", "a"), (7, f"so {item}", "a"), (7, clean, "a"), (None, clean, "b"), (8, None, "a")]
    assert texts(pipeline.drop_benchmark_leaks(spark, documents(spark, rows), scratch_dir)) == {clean: 2, None: 1}


def test_mix_takes_whole_documents(spark):
    common = [(k, prose(50), "a") for k in range(90)]
    rare = [(None, prose(10), "b"), (100, prose(10), None)]
    taken = texts(pipeline.mix(spark, documents(spark, [*common, *rare, (101, None, "a")]), ""))
    assert all(taken[text] == 3 for _, text, _ in rare) and None not in taken
    assert set(taken) <= {text for _, text, _ in [*common, *rare]}


def test_quality_drops_rejected_documents(spark, scratch_dir):
    good = [(k, ". ".join(prose(9).capitalize() for _ in range(12)), "a") for k in range(150)]
    bad = [(1000 + k, "$$ ### " * PICK.randrange(20, 90), "a") for k in range(150)]
    docs = documents(spark, good + bad)
    docs.selectExpr("doc_id", "CAST(doc_id < 1000 AS INT) AS quality").write.parquet(f"{scratch_dir}/labels.parquet")
    assert texts(pipeline.drop_low_quality(spark, docs, scratch_dir)) == Counter(text for _, text, _ in good)


def test_tokenize_places_every_document(spark):
    rows = [(1, prose(30), "a"), (2, None, "a"), (3, prose(5), "b"), (3, prose(5), "b")]
    placed = pipeline.tokenize(spark, documents(spark, rows), "").orderBy("start").collect()
    assert {r.doc_id for r in placed} == {1, 2, 3}
    assert [r.start for r in placed][0] == 0 and all(r.n_tokens >= 1 for r in placed)

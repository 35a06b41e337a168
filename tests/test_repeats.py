"""Repeated keys are told from single ones without moving whole rows. All rows are made up for the test."""

from __future__ import annotations

import os

import pytest

from tests.fixtures import golden_raw_trips
from tripmart.operators.dedup import deduplicate
from tripmart.operators.repeats import split_repeated
from tripmart.plans.checked_marts import judge_trips
from tripmart.plans.models import stage_trips, stage_zones

ROWS = [(1, 0.0, "b"), (1, -0.0, "a"), (None, 2.0, "d"), (None, 2.0, "c"), (2, None, "e"), (None, None, "f"), (3, 1.0, "g")]


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("max_hashes", [1000, 0])
def test_equal_keys_stay_together(spark, max_hashes):
    df = spark.createDataFrame(ROWS, "a int, b double, c string")
    single, repeated = split_repeated(df, ["a", "b"], max_hashes)
    found = {r.c for r in repeated.collect()}
    assert found >= set("abcd") and not found & {r.c for r in single.collect()}
    assert single.count() + repeated.count() == len(ROWS)


def test_many_repeated_keys_are_all_found(spark):
    df = spark.range(5000).selectExpr("id % 4000 AS k", "id")
    single, repeated = split_repeated(df, ["k"])
    assert (single.count(), repeated.count()) == (3000, 2000)
    assert sorted(r.id for r in deduplicate(df, ["k"], ["id"]).collect()) == list(range(4000))


def test_survivors_of_null_and_signed_zero_keys(spark):
    df = spark.createDataFrame(ROWS, "a int, b double, c string")
    assert sorted(r.c for r in deduplicate(df, ["a", "b"], ["c"]).collect()) == ["a", "c", "e", "f", "g"]


def test_rows_without_repeated_keys_are_not_shuffled(spark):
    df = spark.range(100).selectExpr("id AS k", "id")
    assert _shuffles(deduplicate(df, ["k"], ["id"])) == 0
    assert _shuffles(judge_trips(stage_trips(golden_raw_trips(spark).dropDuplicates(["tpep_pickup_datetime"]).limit(1)))) <= 1

"""Profiles against pandas on small frames, including the quartile example and odd values."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest

from tripmart.operators import profiling, sketches
from tripmart.operators.quantiles import exact_quantiles


def test_quartile_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    row = profiling.profile_numeric({"t": df}).first()
    assert (row["count"], row.mean, row.min, row.max) == (4, 4.0, 1.0, 10.0)
    assert math.isclose(row["std"], 4.08248290463863)
    assert (row.p25, row.p50, row.p75) == (1.75, 2.5, 4.75)


@pytest.mark.parametrize("buckets,sorted_values", [(1, 1), (3, 7), (64, 1), (64, 100_000)])
def test_exact_quantiles_match_pandas(spark, buckets, sorted_values):
    rng = random.Random(7)
    values = [rng.choice([rng.randint(-5, 5), rng.random() * 1e6, 0.0]) for _ in range(997)] + [3.0] * 300
    df = spark.createDataFrame([("a", float(v)) for v in values] + [("b", 1.0)], "k string, v double")
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", (0.25, 0.5, 0.75), buckets, sorted_values).collect()}
    s = pd.Series(values)
    for i, q in enumerate((0.25, 0.5, 0.75)):
        r = got["a"]
        value = r[f"q{i}_lo"] + (r[f"q{i}_hi"] - r[f"q{i}_lo"]) * r[f"q{i}_frac"]
        assert math.isclose(value, s.quantile(q), rel_tol=1e-12, abs_tol=1e-9)
        assert got["b"][f"q{i}_lo"] == 1.0


def test_profiles_of_empty_and_all_null_columns(spark):
    df = spark.createDataFrame([(None, None, None)], "x double, s string, t timestamp_ntz")
    num = profiling.profile_numeric({"t": df}).first()
    assert num["count"] == 0 and num.mean is None and num.p50 is None and num["std"] is None
    cat = profiling.profile_categorical(spark, {"t": df}).first()
    assert (cat["count"], cat.distinct_count, cat.top, cat.freq) == (0, 0, None, None)
    ts = profiling.profile_timestamps({"t": df}).first()
    assert ts["count"] == 0 and ts.mean is None


def test_categorical_ties_go_to_smallest(spark):
    rows = [("b",), ("a",), ("b",), ("a",), ("c",), ("nan",), (None,), ("A",)]
    r = profiling.profile_categorical(spark, {"t": spark.createDataFrame(rows, "s string")}).first()
    assert (r["count"], r.distinct_count, r.top, r.freq) == (7, 5, "a", 2)


def test_timestamp_profile_floors_to_micro(spark):
    base = dt.datetime(2024, 3, 10, 1, 59, 59)
    rows = [(base,), (base + dt.timedelta(seconds=1),), (base + dt.timedelta(seconds=2),), (None,)]
    df = spark.createDataFrame([(str(r[0]) if r[0] else None,) for r in rows], "s string").selectExpr(
        "CAST(s AS TIMESTAMP_NTZ) AS t"
    )
    r = profiling.profile_timestamps({"x": df}).first()
    assert r["count"] == 3
    assert r.mean == base + dt.timedelta(seconds=1)
    assert r.p25 == base + dt.timedelta(seconds=0.5)
    assert r.p75 == base + dt.timedelta(seconds=1.5)


def test_approximate_profile_within_rank_bound(spark):
    rng = random.Random(3)
    values = [rng.gauss(0, 1) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = sketches.approx_profile_numeric({"t": df}).first()
    ordered = sorted(values)
    n = len(values)
    for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
        rank = ordered.index(got)
        assert abs(rank - (n - 1) * q) <= 0.01 * n
    assert r["count"] == n and math.isclose(r.mean, sum(values) / n)


def test_preview_goes_on_in_the_next_part_file(spark, scratch_dir):
    folder = f"{scratch_dir}/part files"
    for k in range(4):
        spark.range(2 * k, 2 * k + 2).coalesce(1).write.mode("append").parquet(f"{folder}/part={k}")
    rows = profiling.preview_rows(spark.read.parquet(*(f"{folder}/part={k}" for k in range(4))), 5).collect()
    assert [tuple(r) for r in rows] == [(k, k) for k in range(5)]
    assert profiling.preview_rows(spark.read.parquet(folder).where("false").select("id"), 0).count() == 0

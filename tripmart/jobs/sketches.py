"""Approximate profile and report jobs for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs.layout import Layout, facts, source_tables
from tripmart.operators import sketches


def approx_profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_profile_numeric(source_tables(spark, Layout.discover(spark, folder)))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_counts(facts(spark, Layout.discover(spark, folder)))


def approx_top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitters(facts(spark, Layout.discover(spark, folder)), "pickup_zone")

"""Dashboard report jobs over the trip fact built from a landing folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs.layout import Layout, facts, staged_trips
from tripmart.operators import reports
from tripmart.operators.demand import forecast_demand


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return facts(spark, Layout.discover(spark, folder))


def weekly_trip_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_trip_volume(_fact(spark, folder))


def revenue_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_borough(_fact(spark, folder))


def avg_fare_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_fare_by_payment_type(_fact(spark, folder))


def headline_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headline_totals(_fact(spark, folder))


def borough_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.borough_revenue_share(_fact(spark, folder))


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_pickup_zones(_fact(spark, folder))


def hourly_pickup_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_pickup_profile(_fact(spark, folder))


def zone_flows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.zone_flows(_fact(spark, folder))


def forecast_zone_demand(
    spark: SparkSession,
    folder: str,
    history_start: dt.datetime = dt.datetime(2024, 1, 1),
    week_start: dt.datetime = dt.datetime(2024, 1, 25),
) -> DataFrame:
    """Hourly pickups per zone, forecast for the last week of January 2024 unless told otherwise, beside the actual ones."""
    return forecast_demand(staged_trips(spark, Layout.discover(spark, folder)), history_start, week_start)

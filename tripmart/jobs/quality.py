"""Data-check jobs over the models built from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs.layout import Layout, raw_trips, raw_zones
from tripmart.operators import checks
from tripmart.plans import models
from tripmart.session import stored


def model_frames(raw_trip_rows: DataFrame, raw_zone_rows: DataFrame) -> dict[str, DataFrame]:
    """The four checked models, built as one lazy plan from the raw relations."""
    stg_trips = models.stage_trips(raw_trip_rows)
    stg_zones = models.stage_zones(raw_zone_rows)
    fact = models.trip_facts(models.enrich_trips(stg_trips, stg_zones))
    return {
        "stg_yellow_trips": stg_trips,
        "stg_taxi_zones": stg_zones,
        "fct_trips": fact,
        "dim_zones": models.zone_dimension(stg_zones),
    }


def _models(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    layout = Layout.discover(spark, folder)
    return model_frames(raw_trips(spark, layout), raw_zones(spark, layout))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.not_null_counts(_models(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.unique_violations(_models(spark, folder))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return checks.accepted_value_violations(_models(spark, folder))


def quality_report(spark: SparkSession, folder: str, raise_on_failure: bool = False) -> DataFrame:
    """The report of all 18 checks.

    With raise_on_failure a failing check raises ChecksFailed once the report is
    stored, so a scheduler sees the run fail.
    """
    report = stored(checks.quality_report(_models(spark, folder)), "quality-report")
    checks.raise_if_failed(report, raise_on_failure)
    return report

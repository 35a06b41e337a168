"""Marts that hold only rows passing every data check, with the others in quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.keys import trip_id
from tripmart.operators import checks
from tripmart.operators.repeats import split_repeated
from tripmart.plans import models
from tripmart.plans.fact_updates import QUALITY_TABLE, fact_alone
from tripmart.plans.views import FACT_TABLE, ZONE_DIM_TABLE
from tripmart.plans.warehouse import Warehouse
from tripmart.session import ScratchTables

HELD_TRIPS_TABLE = "marts.held_back_trips"
HELD_ZONES_TABLE = "marts.held_back_zones"
#: Column of the quarantine tables with the numbers of the checks a row failed.
FAILED = "failed_checks"

# What the fact checks say about a trip's own columns; the other fact columns are filled in by the zone join.
TRIP_MODELS = ("stg_yellow_trips", "fct_trips")
ZONE_MODELS = ("stg_taxi_zones", "dim_zones")


def failed_checks(df: DataFrame, of_models: tuple[str, ...], repeated: Column) -> Column:
    """Numbers of the declared checks of some models that a row fails, in order.

    ``repeated`` tells whether the row's value under a uniqueness check occurs more
    than once. Checks of columns that df lacks are left out.
    """
    failed = []
    for check in checks.DECLARED_CHECKS:
        if check.model not in of_models or check.column not in df.columns:
            continue
        value = F.col(check.column)
        wrong = {
            "not_null": value.isNull(),
            "unique": value.isNotNull() & repeated,
            "accepted_values": value.isNotNull() & ~value.isin(*check.accepted),
        }[check.kind]
        failed.append(F.when(wrong, F.lit(check.check_no)))
    return F.array_compact(F.array(*failed))


def judge_zones(zones: DataFrame) -> DataFrame:
    """Staged zones with the checks each listing fails; every listing of a repeated id fails."""
    repeats = checks.repeated_values(zones, "location_id").select(F.col("value").alias("location_id"), F.lit(True).alias("repeated"))
    judged = zones.join(repeats, "location_id", "left")
    failed = failed_checks(zones, ZONE_MODELS, F.coalesce("repeated", F.lit(False)))
    return judged.select(*zones.columns, failed.alias(FAILED))


def judge_trips(trips: DataFrame) -> DataFrame:
    """Staged trips with the checks each fails; trips that pass the others but share a trip_id all fail that one."""
    known = trips.withColumn("trip_id", trip_id())
    alone, repeated = split_repeated(known.withColumn(FAILED, failed_checks(known, TRIP_MODELS, F.lit(False))), ["trip_id"])
    columns = [*trips.columns, FAILED]
    if repeated is None:
        return alone.select(*columns)
    sharing = checks.repeated_values(repeated.where(F.size(FAILED) == 0), "trip_id")
    sharing = sharing.select(F.col("value").alias("trip_id"), F.lit(True).alias("repeated"))
    clash = F.coalesce("repeated", F.lit(False)) & (F.size(FAILED) == 0)
    failed = F.when(clash, failed_checks(known, TRIP_MODELS, F.lit(True))).otherwise(F.col(FAILED))
    judged = repeated.join(sharing, "trip_id", "left").select(*trips.columns, failed.alias(FAILED))
    return alone.select(*columns).unionByName(judged)


def publish_checked(raw_trips: DataFrame, raw_zones: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build the marts from the rows that pass all checks and publish them with the quarantine tables.

    All 18 checks run on the new marts first. If one fails, its report is stored,
    ChecksFailed is raised and the previous marts stay published.
    """
    wh = warehouse
    passed = F.size(FAILED) == 0
    scratch = ScratchTables(wh.spark, "checked-marts")
    trips = scratch.store(judge_trips(models.stage_trips(raw_trips)), "trips")
    zones = scratch.store(judge_zones(models.stage_zones(raw_zones)), "zones")
    good_trips, good_zones = (df.where(passed).drop(FAILED) for df in (trips, zones))
    versions = {
        FACT_TABLE: wh.write(models.trip_facts(models.enrich_trips(good_trips, good_zones)), FACT_TABLE),
        ZONE_DIM_TABLE: wh.write(models.zone_dimension(good_zones), ZONE_DIM_TABLE),
        HELD_TRIPS_TABLE: wh.write(trips.where(~passed), HELD_TRIPS_TABLE),
        HELD_ZONES_TABLE: wh.write(zones.where(~passed), HELD_ZONES_TABLE),
    }
    report = checks.quality_report(
        {
            "stg_yellow_trips": good_trips,
            "stg_taxi_zones": good_zones,
            "fct_trips": wh.spark.read.parquet(versions[FACT_TABLE]),
            "dim_zones": wh.spark.read.parquet(versions[ZONE_DIM_TABLE]),
        }
    )
    wh.write_and_publish({QUALITY_TABLE: report.coalesce(1)})
    scratch.drop("trips", "zones")
    checks.raise_if_failed(wh.table(QUALITY_TABLE))
    wh.publish(versions | fact_alone(versions[FACT_TABLE]))
    return wh.table(FACT_TABLE)

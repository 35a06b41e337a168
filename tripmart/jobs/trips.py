"""Load, stage, enrich and build jobs over a landing folder.

Each job takes (spark, folder) and returns a DataFrame. Jobs that must store a
table write it as a new version in the session's warehouse and return the
stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import month_start, trip_duration_minutes as duration
from tripmart.functions.keys import trip_id
from tripmart.functions.nulls import normalize_nulls as normalize_nulls_df
from tripmart.jobs.layout import Layout, raw_trips, raw_zones, staged_trips, staged_zones, zone_lookup_typed
from tripmart.operators import dedup, validity
from tripmart.operators.lookup import join_zone_role, zone_side_is_small
from tripmart.plans import models
from tripmart.plans.fact_updates import fact_alone
from tripmart.plans.loading import loaded_row_counts, report_loaded_rows
from tripmart.plans.warehouse import Warehouse, folder_warehouse
from tripmart.schemas import (
    RAW_SURVIVOR_ORDER,
    RAW_TRIP_COLUMNS,
    RAW_TRIP_KEY,
    SOURCE_FILE,
    STAGED_TRIP_RENAMES,
    TRIP_KEY,
)
from tripmart.sources.conform import schema_drift
from tripmart.sources.zones import zone_conflicts

RAW_TRIPS = "raw.yellow_trips"
RAW_ZONES = "raw.taxi_zones"
FACT = "marts.fct_trips"
ZONE_DIM = "marts.dim_zones"


def _layout(spark: SparkSession, folder: str) -> Layout:
    return Layout.discover(spark, folder)


# --- loading -------------------------------------------------------------------------------


def load_raw_tables(spark: SparkSession, layout: Layout, warehouse: Warehouse | None = None) -> dict[str, str]:
    """Full refresh of both raw tables: write new versions, then publish them together.

    The trip files are written in one distributed write with their source file
    kept as a lineage column. Returns the new version folders.
    """
    wh = warehouse or folder_warehouse(spark, layout.folder)
    frames = {
        RAW_TRIPS: raw_trips(spark, layout, with_source=True),
        RAW_ZONES: raw_zones(spark, layout),
    }
    versions = wh.write_and_publish(frames)
    report_loaded_rows(spark, versions[RAW_TRIPS])
    return versions


def load_trips_only(spark: SparkSession, layout: Layout, warehouse: Warehouse | None = None) -> str:
    wh = warehouse or folder_warehouse(spark, layout.folder)
    version = wh.write_and_publish({RAW_TRIPS: raw_trips(spark, layout, with_source=True)})[RAW_TRIPS]
    report_loaded_rows(spark, version)
    return version


def load_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Land every trip file in the raw trips table (replacing it) and return its rows."""
    layout = _layout(spark, folder)
    wh = folder_warehouse(spark, folder)
    load_trips_only(spark, layout, wh)
    return wh.table(RAW_TRIPS).select(*RAW_TRIP_COLUMNS)


def load_raw_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Land the zone lookup in the raw zones table (replacing it) and return its rows."""
    wh = folder_warehouse(spark, folder)
    wh.write_and_publish({RAW_ZONES: raw_zones(spark, _layout(spark, folder))})
    return wh.table(RAW_ZONES)


def full_refresh_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full raw load twice; each run's table sizes show replacement, not appending."""
    layout = _layout(spark, folder)
    wh = folder_warehouse(spark, folder)
    rows = []
    for run in (1, 2):
        load_raw_tables(spark, layout, wh)
        rows.append((run, "raw_trips", wh.row_count(RAW_TRIPS)))
        rows.append((run, "raw_zones", wh.row_count(RAW_ZONES)))
    return spark.createDataFrame(rows, "run int, table_name string, row_count bigint")


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """The January file with NaN and the 'nan'/'NaT' text markers as NULL; types kept."""
    layout = _layout(spark, folder)
    return normalize_nulls_df(spark.read.parquet(layout.trip_paths[0]))


def union_monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Both trip files conformed to the raw types and appended, with their file name."""
    raw = raw_trips(spark, _layout(spark, folder), null_markers=False, with_source=True)
    return raw.select(
        F.col(SOURCE_FILE).alias("file_name"), "VendorID", "passenger_count", "RatecodeID", "Airport_fee"
    )


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each trip file contributes to a load."""
    return loaded_row_counts(raw_trips(spark, _layout(spark, folder), with_source=True))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip file's physical columns against the raw schema."""
    return schema_drift(spark, _layout(spark, folder).trip_paths)


# --- staging and models ----------------------------------------------------------------------


def filter_valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    return validity.filter_valid_trips(raw_trips(spark, _layout(spark, folder)))


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the validity rule drops, with reasons; also stored as the quarantine table."""
    wh = folder_warehouse(spark, folder)
    wh.write_and_publish({"raw.rejected_trips": validity.rejected_trips(raw_trips(spark, _layout(spark, folder)))})
    return wh.table("raw.rejected_trips")


def rank_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    ranked = models.ranked_valid_trips(raw_trips(spark, _layout(spark, folder)))
    return ranked.select(*TRIP_KEY, "tip_amount", "payment_type", "row_num")


# Raw columns outside the key and the survivor order break the remaining ties, so that
# copies differing only there still give one repeatable survivor.
RAW_TIE_BREAKERS = ["store_and_fwd_flag", "improvement_surcharge", "Airport_fee"]


def deduplicate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid raw rows, one per trip key, all 19 raw columns."""
    valid = validity.filter_valid_trips(raw_trips(spark, _layout(spark, folder)))
    return dedup.deduplicate(valid, RAW_TRIP_KEY, RAW_SURVIVOR_ORDER + RAW_TIE_BREAKERS)


def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips, also exposed to the session as the view stg_yellow_trips."""
    df = staged_trips(spark, _layout(spark, folder))
    df.createOrReplaceTempView("stg_yellow_trips")
    return df


def stage_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Staged zones, also exposed to the session as the view stg_taxi_zones."""
    df = staged_zones(spark, _layout(spark, folder))
    df.createOrReplaceTempView("stg_taxi_zones")
    return df


def _zone_join(spark: SparkSession, folder: str, role: str) -> DataFrame:
    layout = _layout(spark, folder)
    zones = staged_zones(spark, layout)
    joined = join_zone_role(staged_trips(spark, layout), zones, role, zone_side_is_small(zones))
    return joined.select(*TRIP_KEY, f"{role}_borough", f"{role}_zone", f"{role}_service_zone")


def join_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    return _zone_join(spark, folder, "pickup")


def join_dropoff_zone(spark: SparkSession, folder: str) -> DataFrame:
    return _zone_join(spark, folder, "dropoff")


def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched trips, also exposed to the session as the view int_trips_with_zones."""
    layout = _layout(spark, folder)
    df = models.enrich_trips(staged_trips(spark, layout), staged_zones(spark, layout))
    df.createOrReplaceTempView("int_trips_with_zones")
    return df


def _facts(spark: SparkSession, layout: Layout) -> DataFrame:
    return models.build_facts(raw_trips(spark, layout), raw_zones(spark, layout))


def build_trip_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact and store it as marts.fct_trips, replacing the previous version."""
    wh = folder_warehouse(spark, folder)
    wh.publish(fact_alone(wh.write(_facts(spark, _layout(spark, folder)), FACT)))
    return wh.table(FACT)


def build_zone_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Store the zone dimension as marts.dim_zones, replacing the previous version."""
    wh = folder_warehouse(spark, folder)
    wh.write_and_publish({ZONE_DIM: models.zone_dimension(staged_zones(spark, _layout(spark, folder)))})
    return wh.table(ZONE_DIM)


def surrogate_trip_key(spark: SparkSession, folder: str) -> DataFrame:
    return staged_trips(spark, _layout(spark, folder)).select(*TRIP_KEY, trip_id().alias("trip_id"))


def _durations(spark: SparkSession, folder: str) -> DataFrame:
    return staged_trips(spark, _layout(spark, folder)).select(
        trip_id().alias("trip_id"),
        "pickup_datetime",
        "dropoff_datetime",
        duration(F.col("pickup_datetime"), F.col("dropoff_datetime")).alias("trip_duration_minutes"),
    )


def trip_duration_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return _durations(spark, folder)


def negative_duration_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _durations(spark, folder).where(F.col("trip_duration_minutes") < 0)


# --- reconciliation and data-health reports -------------------------------------------------


def zone_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of staged trips whose pickup and drop-off ids exist among staged zone ids.

    Zone ids are deduplicated before the join (a semi-join), so an id listed twice
    still counts its trips once.
    """
    layout = _layout(spark, folder)
    trips = staged_trips(spark, layout).select("pickup_location_id", "dropoff_location_id")
    ids = staged_zones(spark, layout).where(F.col("location_id").isNotNull()).select("location_id").distinct()
    small = zone_side_is_small(ids)
    ids = F.broadcast(ids) if small else ids
    flagged = trips
    for role in ("pickup", "dropoff"):
        z = ids.select(F.col("location_id").alias(f"__{role}_id"), F.lit(True).alias(f"__{role}_hit"))
        flagged = flagged.join(z, flagged[f"{role}_location_id"] == z[f"__{role}_id"], "left")
    totals = flagged.agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("__pickup_hit")).alias("pickup"),
        F.count_if(F.col("__dropoff_hit")).alias("dropoff"),
    )
    per_role = totals.select(
        "trips",
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup").alias("matched")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff").alias("matched")),
            )
        ).alias("r"),
    )
    return per_role.select(
        "r.role",
        "trips",
        "r.matched",
        (F.col("trips") - F.col("r.matched")).alias("unmatched"),
        F.when(F.col("trips") > 0, F.col("r.matched") / F.col("trips")).alias("match_rate"),
    )


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts from raw rows through validity, deduplication and the joins to the fact.

    One job: the five counts are unioned aggregates over one plan, and Spark reuses
    the shared scan and deduplication shuffle between them.
    """
    layout = _layout(spark, folder)
    raw = raw_trips(spark, layout)
    valid = validity.filter_valid_trips(raw)
    staged = models.stage_trips(raw)
    zones = staged_zones(spark, layout)
    enriched = models.enrich_trips(staged, zones)
    fact = models.trip_facts(enriched)
    parts = [("raw", raw), ("valid", valid), ("staged", staged), ("enriched", enriched), ("fact", fact)]
    out = None
    for stage, df in parts:
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(stage).alias("stage"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def duplicate_trip_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Trip keys held by two or more raw rows, with copies and distinct full rows."""
    raw = raw_trips(spark, _layout(spark, folder))
    groups = dedup.duplicate_groups(raw, RAW_TRIP_KEY, RAW_TRIP_COLUMNS)
    renames = dict(STAGED_TRIP_RENAMES)
    return groups.select(*[F.col(c).alias(renames[c]) for c in RAW_TRIP_KEY], "copies", "distinct_rows")


def out_of_period_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose pickup month differs from the month their file covers."""
    layout = _layout(spark, folder)
    raw = raw_trips(spark, layout, with_source=True)
    periods = layout.periods()
    period = F.lit(None).cast("date")
    for name, first_day in periods.items():
        period = F.when(F.col(SOURCE_FILE) == name, F.lit(first_day)).otherwise(period)
    month = month_start(F.col("tpep_pickup_datetime"))
    outside = raw.where(F.col("tpep_pickup_datetime").isNotNull() & (month != period))
    return outside.groupBy(F.col(SOURCE_FILE).alias("file_name"), month.alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def scan_zone_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup read as its CSV: missing tokens NULL, column types inferred."""
    return zone_lookup_typed(spark, _layout(spark, folder))


def zone_lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Zone ids listed more than once in the lookup, with each listing, to fix at the source."""
    return zone_conflicts(raw_zones(spark, _layout(spark, folder)))

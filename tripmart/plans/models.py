"""The warehouse models as DataFrame -> DataFrame functions.

raw trips -> staged trips -> enriched trips -> trip fact
raw zones -> staged zones -> zone dimension

Composed, they form one logical plan: the validity filter reaches the Parquet
scan, deduplication is one shuffle on the trip key, and both zone roles are
broadcast joins against the same small lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import trip_duration_minutes
from tripmart.functions.keys import trip_id
from tripmart.functions.nulls import fill_unknown
from tripmart.operators.dedup import deduplicate, rank_duplicates
from tripmart.operators.lookup import join_zone_role, zone_side_is_small
from tripmart.operators.validity import filter_valid_trips
from tripmart.schemas import (
    ENRICHED_TRIP_COLUMNS,
    FACT_COLUMNS,
    STAGED_TRIP_RENAMES,
    STAGED_ZONE_COLUMNS,
    SURVIVOR_ORDER,
    TRIP_KEY,
    ZONE_ATTRIBUTES,
)


def rename_to_staged(raw: DataFrame) -> DataFrame:
    """Keep the 16 staged columns under their snake-case names; values are unchanged."""
    return raw.select(*[F.col(r).alias(s) for r, s in STAGED_TRIP_RENAMES])


def ranked_valid_trips(raw: DataFrame) -> DataFrame:
    """Valid trips in staged names, numbered within each trip key in survivor order."""
    return rank_duplicates(rename_to_staged(filter_valid_trips(raw)), TRIP_KEY, SURVIVOR_ORDER)


def stage_trips(raw: DataFrame) -> DataFrame:
    """Valid trips, renamed, one row per trip key. Filtering comes before deduplication."""
    return deduplicate(rename_to_staged(filter_valid_trips(raw)), TRIP_KEY, SURVIVOR_ORDER)


def stage_zones(raw_zones: DataFrame) -> DataFrame:
    """Rename the id and default a missing borough or service zone; zone may stay NULL."""
    return raw_zones.select(
        F.col("LocationID").alias("location_id"),
        fill_unknown(F.col("Borough")).alias("borough"),
        F.col("Zone").alias("zone"),
        fill_unknown(F.col("service_zone")).alias("service_zone"),
    )


def join_zones(trips: DataFrame, zones: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Both zone roles joined on, attributes as they are (NULL when unmatched)."""
    if broadcast is None:
        broadcast = zone_side_is_small(zones)
    joined = join_zone_role(trips, zones, "pickup", broadcast)
    return join_zone_role(joined, zones, "dropoff", broadcast)


def enrich_trips(staged: DataFrame, zones: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Staged trips with pickup and drop-off zone attributes, 'Unknown' where missing."""
    joined = join_zones(staged, zones, broadcast)
    cols = []
    for name in ENRICHED_TRIP_COLUMNS:
        role, _, attr = name.partition("_")
        if role in ("pickup", "dropoff") and attr in ZONE_ATTRIBUTES:
            cols.append(fill_unknown(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def trip_facts(enriched: DataFrame) -> DataFrame:
    """The fact: enriched rows plus trip_id and the signed duration in minutes."""
    extra = {
        "trip_id": trip_id(),
        "trip_duration_minutes": trip_duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime")),
    }
    return enriched.select(*[extra[c].alias(c) if c in extra else F.col(c) for c in FACT_COLUMNS])


def zone_dimension(staged_zones: DataFrame) -> DataFrame:
    """The four staged zone columns, passed through."""
    return staged_zones.select(*STAGED_ZONE_COLUMNS)


def build_facts(raw_trips: DataFrame, raw_zones: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """raw trips and raw zones -> trip fact, as one plan."""
    return trip_facts(enrich_trips(stage_trips(raw_trips), stage_zones(raw_zones), broadcast))

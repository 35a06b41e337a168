"""Joining trips to the zone dimension in its pickup and drop-off roles.

The zone lookup is broadcast only behind a row-count check. Above the bound the
join falls back to a salted shuffle join, so one very busy zone is spread over
many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import ZONE_ATTRIBUTES

# Largest zone table that is broadcast to every task.
MAX_BROADCAST_ZONES = 1_000_000
# Salt buckets for the shuffle join used above that bound.
SALT_BUCKETS = 64


def zone_side_is_small(zones: DataFrame, max_rows: int = MAX_BROADCAST_ZONES) -> bool:
    """True when the zone table has at most max_rows rows (counts no more than max_rows + 1)."""
    return zones.limit(max_rows + 1).count() <= max_rows


def role_zones(zones: DataFrame, role: str) -> DataFrame:
    """The staged zones with role-prefixed names, so both roles can join one trip row."""
    return zones.select(
        F.col("location_id").alias(f"__{role}_zone_id"),
        *[F.col(a).alias(f"{role}_{a}") for a in ZONE_ATTRIBUTES],
    )


def join_zone_role(trips: DataFrame, zones: DataFrame, role: str, broadcast: bool = True) -> DataFrame:
    """Left-join each trip to the zone rows matching its {role}_location_id.

    Every trip survives; a zone id listed twice repeats the trip. Attributes stay
    NULL when unmatched (no default is applied here).
    """
    z = role_zones(zones, role)
    zid = f"__{role}_zone_id"
    tid = f"{role}_location_id"
    if broadcast:
        joined = trips.join(F.broadcast(z), trips[tid] == z[zid], "left")
        return joined.drop(zid)
    salt = "__salt"
    salted_trips = trips.withColumn(salt, F.pmod(F.xxhash64(*trips.columns), F.lit(SALT_BUCKETS)))
    salted_zones = z.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    cond = (salted_trips[tid] == salted_zones[zid]) & (salted_trips[salt] == salted_zones[salt])
    joined = salted_trips.join(salted_zones, cond, "left")
    return joined.drop(zid).drop(salt)

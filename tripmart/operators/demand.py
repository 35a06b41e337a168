"""Hourly demand per pickup zone: what to expect in a coming week, and what happened.

A zone's expected pickups in an hour are its mean per hour over the training
period times the city's profile of that hour of the week. The profile is learned
from all zones together, so quiet zones follow the city's rhythm instead of their
own few trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK_HOURS = 168
#: Trips of an average hour that are added to each hour of the week, so that a thin history gives no wild profile.
PRIOR_TRIPS = 20


def hour_index(ts: Column) -> Column:
    """Wall-clock hours since 1970-01-01 00:00."""
    return F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)


def _hours(moment: dt.datetime) -> int:
    return int((moment - dt.datetime(1970, 1, 1)).total_seconds() // 3600)


def _wall_clock(moment: dt.datetime) -> Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def slot_of(hour: str, start: int) -> Column:
    """Which hour of the forecast week an hour index falls on, whole weeks apart."""
    return F.pmod(F.col(hour) - start, F.lit(WEEK_HOURS))


def forecast_demand(trips: DataFrame, history_start: dt.datetime, week_start: dt.datetime) -> DataFrame:
    """Forecast and actual pickups per zone and hour of the week that begins at week_start.

    Zones are those with a pickup before the week; forecasts use nothing picked up
    later. A zone without trips since history_start is forecast at 0. Both times are
    whole wall-clock hours; trips without a pickup time or zone are ignored.
    """
    first, start = _hours(history_start), _hours(week_start)
    hours = start - first
    hour, zone = F.col("hour"), "pickup_location_id"
    counts = (
        trips.where(F.col("pickup_datetime").isNotNull() & F.col(zone).isNotNull())
        .where(F.col("pickup_datetime") < _wall_clock(week_start + dt.timedelta(hours=WEEK_HOURS)))
        .groupBy(zone, hour_index(F.col("pickup_datetime")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    history = counts.where(hour < start)
    zones = history.groupBy(zone).agg(
        (F.coalesce(F.sum(F.when(hour >= first, F.col("trips"))), F.lit(0)) / F.lit(hours)).alias("mean_trips")
    )

    # One row per hour of the week, with how often the history covers it; hours without a trip count too.
    covered = trips.sparkSession.range(first, start).select(slot_of("id", start).alias("slot"))
    covered = covered.groupBy("slot").agg(F.count(F.lit(1)).alias("hours"))
    seen = history.where(hour >= first).groupBy(slot_of("hour", start).alias("slot")).agg(F.sum("trips").alias("trips"))
    city = history.where(hour >= first).agg((F.coalesce(F.sum("trips"), F.lit(0)) / F.lit(hours)).alias("city_mean"))
    expected = F.col("city_mean") * F.col("hours") + PRIOR_TRIPS
    profile = (
        covered.join(seen, "slot", "left")
        .join(F.broadcast(city))
        .select("slot", ((F.coalesce("trips", F.lit(0)) + PRIOR_TRIPS) / expected).alias("factor"))
    )

    grid = zones.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)))).withColumn("hour", F.col("slot") + start)
    actual = counts.where(hour >= start)
    return (
        grid.join(F.broadcast(profile), "slot", "left")
        .join(actual, [zone, "hour"], "left")
        .select(
            zone,
            (_wall_clock(week_start) + F.make_dt_interval(hours=F.col("slot").cast("int"))).alias("pickup_hour"),
            (F.col("mean_trips") * F.coalesce("factor", F.lit(1.0))).alias("forecast_trips"),
            F.coalesce("trips", F.lit(0)).cast("bigint").alias("actual_trips"),
        )
    )


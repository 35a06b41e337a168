"""The trip validity rule and the quarantine of the rows it rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A trip is valid when each of these is strictly positive; checked in this order.
VALIDITY_COLUMNS = ("trip_distance", "fare_amount", "passenger_count")


def _positive(c: Column) -> Column:
    """True only for a value above 0; NULL and NaN are not positive."""
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def is_valid_trip(distance="trip_distance", fare="fare_amount", passengers="passenger_count") -> Column:
    return _positive(F.col(distance)) & _positive(F.col(fare)) & _positive(F.col(passengers))


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Rows whose distance, fare and passenger count are all strictly positive.

    Written as plain comparisons so that the bounds reach the Parquet scan as pushed filters.
    """
    d, f, p = (F.col(c) for c in VALIDITY_COLUMNS)
    return trips.where((d > 0) & (f > 0) & (p > 0) & ~F.isnan(d) & ~F.isnan(f))


def rejection_reasons() -> Column:
    """The failed conditions, in fixed order; empty for a valid row."""
    flags = [F.when(~_positive(F.col(c)), F.lit(c)) for c in VALIDITY_COLUMNS]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def rejected_trips(trips: DataFrame) -> DataFrame:
    """Rows the validity rule drops, each with the list of conditions it failed."""
    return trips.where(~is_valid_trip()).withColumn("reasons", rejection_reasons())

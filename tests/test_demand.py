"""The demand forecast is no worse than a zone's plain mean and knows nothing of the week it forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.jobs.layout import Layout, staged_trips
from tripmart.operators.demand import forecast_demand

HISTORY, WEEK = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 25)


def test_forecast_beats_the_mean_and_ignores_later_trips(spark):
    trips = staged_trips(spark, Layout.discover(spark, data_dir("sf0.01"))).select("pickup_datetime", "pickup_location_id")
    known = trips.toPandas().dropna()
    before = known[known.pickup_datetime < WEEK]
    rows = forecast_demand(trips, HISTORY, WEEK).toPandas()
    assert len(rows) == before.pickup_location_id.nunique() * 168
    assert rows.pickup_hour.min() == WEEK and rows.pickup_hour.max() == WEEK + dt.timedelta(hours=167)
    assert rows.forecast_trips.notna().all() and (rows.forecast_trips >= 0).all()

    zones = set(before.pickup_location_id)
    week = known[(known.pickup_datetime >= WEEK) & (known.pickup_datetime < WEEK + dt.timedelta(days=7))]
    assert rows.actual_trips.sum() == week.pickup_location_id.isin(zones).sum()
    mean = before[before.pickup_datetime >= HISTORY].groupby("pickup_location_id").size() / (24 * 24)
    plain = rows.pickup_location_id.map(mean).fillna(0)
    error = ((rows.forecast_trips - rows.actual_trips) ** 2).sum()
    assert error <= 1.02 * ((plain - rows.actual_trips) ** 2).sum()

    again = forecast_demand(trips.where(F.col("pickup_datetime") < "2024-01-25"), HISTORY, WEEK).toPandas()
    key = ["pickup_location_id", "pickup_hour"]
    assert (again.sort_values(key).forecast_trips.round(9).values == rows.sort_values(key).forecast_trips.round(9).values).all()

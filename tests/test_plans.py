"""Physical plans: pushed filters, one shuffle for staging, broadcast zone joins, no Python."""

from __future__ import annotations

from tests.conftest import data_dir
from tripmart.jobs.layout import Layout, facts
from tripmart.jobs.trips import load_raw_tables
from tripmart.plans import models
from tripmart.plans.models import enrich_trips, stage_trips, stage_zones, trip_facts
from tripmart.plans.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_from_stored_raw_tables(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/warehouse")
    load_raw_tables(spark, Layout.discover(spark, data_dir("sf0.001")), wh)
    fact = models.build_facts(spark.table("raw.yellow_trips"), spark.table("raw.taxi_zones"))
    plan = _plan(fact)
    # Whole trips are shuffled once, and only those with a repeated key; the other two shuffles list repeated hashes.
    assert plan.count("Exchange hashpartitioning(vendor_id") == 1, plan
    assert plan.count("Exchange hashpartitioning") == 3, plan
    # Two zone roles, and the repeated hashes for each of both kinds of trips.
    assert plan.count("BroadcastHashJoin") == 4, plan
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(trip_distance), IsNotNull(fare_amount), IsNotNull(passenger_count)" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_fact_plan_from_files_reads_only_needed_columns(spark):
    fact = facts(spark, Layout.discover(spark, data_dir("sf0.001")))
    plan = _plan(fact.groupBy("pickup_borough").count())
    assert "store_and_fwd_flag" not in plan and "improvement_surcharge" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_quality_report_shares_work_across_checks(spark):
    from tripmart.jobs.quality import quality_report

    plan = _plan(quality_report(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    # Four models, each checked in one or two grouped branches over shared inputs.
    assert plan.count("Exchange hashpartitioning") <= 20, plan


def test_profiles_stay_in_the_jvm(spark):
    from tripmart.jobs import profiles

    folder = data_dir("sf0.001")
    for job in (profiles.profile_numeric, profiles.profile_timestamps, profiles.profile_categorical):
        plan = _plan(job(spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__

"""The versioned warehouse: full refreshes, failed runs and published views."""

from __future__ import annotations

import dataclasses
import os

import pytest
from tripmart.plans.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, scratch_dir):
    return Warehouse(spark, os.path.join(scratch_dir, "warehouse"))


def test_schema_change_replaces_catalog_entry(spark, warehouse):
    first = warehouse.write(spark.range(3), "marts.shape_change")
    warehouse.publish({"marts.shape_change": first})
    second = warehouse.write(spark.range(2).selectExpr("id", "id * 2 AS twice"), "marts.shape_change")
    warehouse.publish({"marts.shape_change": second})
    assert spark.table("marts.shape_change").columns == ["id", "twice"]
    assert spark.read.parquet(first).count() == 3  # the earlier version is still on disk

"""Profiling jobs over the data files of a landing folder.

The trip files are profiled as stored; the zone lookup is profiled as its CSV
reads: missing-value tokens NULL and column types inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs.layout import Layout, source_tables
from tripmart.operators import profiling
from tripmart.schemas import RAW_ZONE_COLUMNS


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return source_tables(spark, Layout.discover(spark, folder))


def _trip_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    layout = Layout.discover(spark, folder)
    return {f.name.rsplit(".", 1)[0]: spark.read.parquet(layout.path(f.name)) for f in layout.trip_files}


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_shape(_tables(spark, folder))


def profile_types(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_types(spark, _tables(spark, folder))


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.upper_case_names(spark, _tables(spark, folder))


def profile_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_null_counts(_tables(spark, folder))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_numeric(_tables(spark, folder))


def profile_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_timestamps(_trip_tables(spark, folder))


def profile_categorical(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    zone = Layout.discover(spark, folder).zone_file.rsplit(".", 1)[0]
    # The lookup's text columns are profiled whatever type inference gives them.
    tables[zone] = tables[zone].select(*[c for c in RAW_ZONE_COLUMNS[1:]])
    return profiling.profile_categorical(spark, tables)


def profile_directory(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_directory(spark, _tables(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    layout = Layout.discover(spark, folder)
    return profiling.preview_rows(spark.read.parquet(layout.trip_paths[0]))

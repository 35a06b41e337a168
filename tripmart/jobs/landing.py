"""Jobs over the landing notices: current inventory, reader choice and exactly-once intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.layout import Layout
from tripmart.operators.uploads import upload_changes
from tripmart.plans.landed import LANDED_TRIPS_TABLE, sync_uploads
from tripmart.plans.warehouse import folder_warehouse
from tripmart.schemas import RAW_TRIP_COLUMNS, SOURCE_FILE
from tripmart.sources import landing
from tripmart.streaming.landing import TAKEN_TRIPS_TABLE, FileLedger, append_to_raw, ingest_handler, landed_row_loader
from tripmart.streaming.sinks import run_to_completion
from tripmart.streaming.sources import file_stream


def _notices(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(Layout(folder).notices_path)


def source_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return landing.source_inventory(_notices(spark, folder))


def scan_by_extension(spark: SparkSession, folder: str) -> DataFrame:
    return landing.readers_by_path(_notices(spark, folder))


def take_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append the rows of files noticed since the last run to the raw trips; returns the record of all files taken.

    The record and the stream's progress lie in the folder's warehouse, so each run goes on
    where the last one stopped. A file's rows are those of the upload that its first notice announced.
    """
    layout, wh = Layout(folder), folder_warehouse(spark, folder)
    ledger = FileLedger(spark, f"{wh.root}/intake/taken")
    wh.finish_publishing()
    append_to_raw(wh, {})
    loader = landed_row_loader(wh, spark.read.parquet(layout.path(layout.rows_file)))
    stream = file_stream(spark, folder, layout.notices_file, spark.read.parquet(layout.notices_path).schema)
    run_to_completion(stream, f"{wh.root}/intake/checkpoint", [ingest_handler(ledger, loader)])
    return ledger.taken()


def ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Take all new files, run again, which must add nothing, and return the files taken with their row counts."""
    take_new_files(spark, folder)
    taken = take_new_files(spark, folder)
    landed = folder_warehouse(spark, folder).table(TAKEN_TRIPS_TABLE).groupBy(F.col(SOURCE_FILE).alias("path"))
    return taken.join(landed.agg(F.count("*").alias("rows_landed")), "path", "left").fillna(0, ["rows_landed"])


def reupload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each repeated upload of a trip file changed against the one before it."""
    layout = Layout(folder)
    return upload_changes(_notices(spark, folder), spark.read.parquet(layout.path(layout.rows_file)))


def sync_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the rows of every landed trip file's current upload, going on from the last run."""
    layout, wh = Layout(folder), folder_warehouse(spark, folder)
    uploads = spark.read.parquet(layout.path(layout.rows_file))
    stream = file_stream(spark, folder, layout.notices_file, _notices(spark, folder).schema)
    run_to_completion(stream, f"{wh.root}/sync-checkpoint", [lambda batch, _: sync_uploads(wh, batch, uploads)])
    return wh.table(LANDED_TRIPS_TABLE).select("record_id", "path", *RAW_TRIP_COLUMNS)

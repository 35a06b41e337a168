"""Take each new landing file exactly once, at its first notice, across restarts.

Notices stream in; per micro-batch the eligible paths' first notices are found
with one grouped aggregation, paths taken by earlier batches are removed with an
anti-join against the durable record of taken files (one row per file, so it
grows with the number of files, not with their rows), and the new ones are
recorded under the batch's own folder. A replayed batch rewrites the same folder.
An optional loader appends the new files' rows to the raw trips.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.views import RAW_TRIPS_TABLE
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import SOURCE_FILE
from tripmart.sources.conform import conform_trips
from tripmart.sources.landing import BATCH_FOLDER, first_notices, is_loadable_trip_file
from tripmart.streaming.sinks import read_if_present

#: Rows of the files taken, which are also parts of the raw trips.
TAKEN_TRIPS_TABLE = "raw.taken_trips"
TAKEN_COLUMNS = ["path", "notice_id", "noticed_at", "size_bytes"]
#: Which upload of the path was taken.
UPLOAD = "modified_at"


class FileLedger:
    """The durable record of files taken, one folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def taken_before(self, batch_id: int) -> DataFrame | None:
        taken = read_if_present(self.spark, self.root)
        return None if taken is None else taken.where(F.col("batch_id") < batch_id)

    def record(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def taken(self) -> DataFrame:
        return self.spark.read.parquet(self.root).select(*TAKEN_COLUMNS)


def new_files(notices: DataFrame, earlier: DataFrame | None, folder_pattern: str = BATCH_FOLDER) -> DataFrame:
    """First notices of eligible paths not taken before."""
    eligible = notices.where(is_loadable_trip_file(F.col("path"), folder_pattern))
    firsts = first_notices(eligible).select(*TAKEN_COLUMNS, UPLOAD)
    if earlier is None:
        return firsts
    return firsts.join(earlier.select("path"), "path", "left_anti")


def ingest_handler(
    ledger: FileLedger,
    load: Callable[[DataFrame, int], None] | None = None,
    folder_pattern: str = BATCH_FOLDER,
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that records new files and hands them to the loader.

    ``folder_pattern`` is a regular expression the folder part of a path must match.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_files(batch, ledger.taken_before(batch_id), folder_pattern)
        ledger.record(fresh, batch_id)
        if load is not None:
            load(ledger.spark.read.parquet(f"{ledger.root}/batch_id={batch_id}"), batch_id)

    return handle


def trip_file_loader(spark: SparkSession, raw_root: str) -> Callable[[DataFrame, int], None]:
    """Loader that appends the rows of newly taken trip files under raw_root/batch_id=<n>."""
    from tripmart.sources.conform import read_trip_files

    def load(files: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in files.select("path").collect()]
        target = f"{raw_root.rstrip('/')}/batch_id={batch_id}"
        if paths:
            read_trip_files(spark, paths, with_source=True).write.mode("overwrite").parquet(target)

    return load


def append_to_raw(warehouse: Warehouse, parts: dict[str, str]) -> None:
    """Publish further parts of the taken trips, and raw trips with all parts taken so far.

    Parts of the same name replace each other, so a replayed batch adds nothing. A full
    refresh publishes raw trips without them; the next call puts them back.
    """
    now = warehouse.published()
    taken = now.get(TAKEN_TRIPS_TABLE, {}) | parts
    raw = now.get(RAW_TRIPS_TABLE, {})
    raw = {"monthly": raw} if isinstance(raw, str) else raw
    if taken and (parts or taken.items() - raw.items()):
        warehouse.publish({TAKEN_TRIPS_TABLE: taken, RAW_TRIPS_TABLE: raw | taken})


def landed_row_loader(warehouse: Warehouse, landed: DataFrame) -> Callable[[DataFrame, int], None]:
    """Loader that appends the rows of the taken uploads to the raw trips, found by path and upload time."""

    def load(files: DataFrame, batch_id: int) -> None:
        rows = landed.join(files.select("path", UPLOAD), ["path", UPLOAD]).withColumn(SOURCE_FILE, F.col("path"))
        folder = warehouse.write(conform_trips(rows, keep=[SOURCE_FILE]), TAKEN_TRIPS_TABLE)
        append_to_raw(warehouse, {f"batch-{batch_id}": folder})

    return load

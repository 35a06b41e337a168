"""Streaming jobs: trip rows arrive as files; staged trips and reports stay current.

Each ``*_pass`` function processes whatever has arrived (trigger availableNow)
from the progress and state kept under ``run`` and returns the maintained
table; calling it again after new files land continues from there. The
(spark, folder) jobs run a pass, then start again from the checkpoint to show
that a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import week_start
from tripmart.functions.money import to_cents
from tripmart.functions.nulls import fill_unknown
from tripmart.jobs.layout import Layout, staged_zones
from tripmart.operators.checks import DECLARED_CHECKS, PAYMENT_CODES
from tripmart.operators.lookup import zone_side_is_small
from tripmart.plans.models import join_zones
from tripmart.plans.warehouse import new_run_folder
from tripmart.schemas import SOURCE_FILE, STAGED_TRIP_COLUMNS, TRIP_KEY
from tripmart.streaming.dedup import IMPROVED, NEW, best_copy_updates, changed_rows
from tripmart.streaming.sinks import RunningAggregate, latest_rows, run_to_completion, write_batch
from tripmart.streaming.sources import trip_stream

Handler = Callable[[DataFrame, int], None]


def _sources(spark: SparkSession, layout: Layout) -> list[tuple[str, object]]:
    """(file-name glob, physical schema) per trip file pattern of the layout."""
    return [(f.name, spark.read.parquet(layout.path(f.name)).schema) for f in layout.trip_files]


def _run(
    spark: SparkSession,
    layout: Layout,
    run: str,
    make: Callable[[DataFrame], DataFrame],
    handlers: list[Handler],
    mode: str = "append",
    max_files_per_trigger: int | None = None,
) -> None:
    stream = make(trip_stream(spark, layout.folder, _sources(spark, layout), max_files_per_trigger))
    run_to_completion(stream, f"{run}/checkpoint", handlers, mode)


def _new_trips(updates: DataFrame) -> DataFrame:
    """Staged rows of the trip keys seen for the first time in this batch."""
    return changed_rows(updates).where(F.col("change") == NEW)


def _enriched(changes: DataFrame, zones: DataFrame, broadcast: bool) -> DataFrame:
    joined = join_zones(changes, zones, broadcast)
    return joined.withColumn("pickup_borough", fill_unknown(F.col("pickup_borough")))


def _zones(spark: SparkSession, layout: Layout):
    zones = staged_zones(spark, layout)
    return zones, zone_side_is_small(zones)


# --- staged trips ----------------------------------------------------------------------------


def staged_trips_pass(
    spark: SparkSession,
    layout: Layout,
    run: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the staged trips from newly arrived rows: each batch adds the survivors it changed."""

    def handle(updates: DataFrame, batch_id: int) -> None:
        write_batch(changed_rows(updates).select(*STAGED_TRIP_COLUMNS), f"{run}/staged", batch_id)

    _run(spark, layout, run, best_copy_updates, [handle], "update", max_files_per_trigger)
    return latest_rows(spark.read.parquet(f"{run}/staged"), TRIP_KEY).select(*STAGED_TRIP_COLUMNS)


def stream_stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    layout, run = Layout.discover(spark, folder), new_run_folder(spark, "stream-staging")
    staged_trips_pass(spark, layout, run)
    return staged_trips_pass(spark, layout, run)


# --- weekly volume and borough revenue -------------------------------------------------------


def weekly_volume_pass(spark: SparkSession, layout: Layout, run: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly fact-row counts; a late row updates its own week, however old."""
    zones, small = _zones(spark, layout)
    weekly = RunningAggregate(spark, f"{run}/weekly", ["week_start"], ["trip_count"])

    def handle(updates: DataFrame, batch_id: int) -> None:
        # Week and zones come from trip-key parts, so only new trips change the counts.
        fact_rows = _enriched(_new_trips(updates), zones, small)
        delta = fact_rows.groupBy(week_start(F.col("pickup_datetime")).alias("week_start")).agg(
            F.count(F.lit(1)).cast("bigint").alias("trip_count")
        )
        weekly.apply(delta, batch_id)

    _run(spark, layout, run, best_copy_updates, [handle], "update", max_files_per_trigger)
    return weekly.current().where(F.col("trip_count") > 0)


def stream_weekly_trip_volume(spark: SparkSession, folder: str) -> DataFrame:
    layout, run = Layout.discover(spark, folder), new_run_folder(spark, "stream-weekly")
    weekly_volume_pass(spark, layout, run)
    return weekly_volume_pass(spark, layout, run)


def borough_revenue_pass(spark: SparkSession, layout: Layout, run: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Exact revenue per pickup borough; a later duplicate never adds its amount again."""
    zones, small = _zones(spark, layout)
    revenue = RunningAggregate(spark, f"{run}/revenue", ["pickup_borough"], ["rows", "priced", "cents"])

    def handle(updates: DataFrame, batch_id: int) -> None:
        # Borough and total are trip-key parts, so only new trips change the revenue.
        rows = _enriched(_new_trips(updates), zones, small)
        delta = rows.groupBy("pickup_borough").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count("total_amount").cast("bigint").alias("priced"),
            F.sum(to_cents(F.col("total_amount"))).cast("decimal(38,2)").alias("cents"),
        )
        revenue.apply(delta, batch_id)

    _run(spark, layout, run, best_copy_updates, [handle], "update", max_files_per_trigger)
    snap = revenue.current().where(F.col("rows") > 0)
    return snap.select("pickup_borough", F.when(F.col("priced") > 0, F.col("cents").cast("double")).alias("revenue"))


def stream_revenue_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    layout, run = Layout.discover(spark, folder), new_run_folder(spark, "stream-revenue")
    borough_revenue_pass(spark, layout, run)
    return borough_revenue_pass(spark, layout, run)


# --- staged-trip checks ----------------------------------------------------------------------


def quality_counts_pass(
    spark: SparkSession,
    layout: Layout,
    run: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Checks 1 to 5 (the staged-trip checks) kept current from signed changes.

    The maintained table is keyed by payment_type (a handful of codes) and carries
    the NULL counts of the other checked columns. A survivor replaced by a better
    copy is retracted: its row is looked up in the staged log kept alongside.
    """
    counts = RunningAggregate(
        spark, f"{run}/counts", ["payment_type"], ["rows", "null_pickup", "null_distance", "null_fare"]
    )

    def replaced_rows(improved: DataFrame, batch_id: int) -> DataFrame:
        """The survivors that improved ones take the place of."""
        before = spark.read.parquet(f"{run}/staged").where(F.col("batch_id") < batch_id)
        keys = improved.select(*[F.col(c).alias(f"new_{c}") for c in TRIP_KEY])
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in TRIP_KEY))
        return latest_rows(before.join(keys, same, "left_semi"), TRIP_KEY)

    def handle(updates: DataFrame, batch_id: int) -> None:
        # Stored first: the counts below read the changed rows, not the stream's aggregation again.
        write_batch(changed_rows(updates), f"{run}/staged", batch_id)
        rows = spark.read.parquet(f"{run}/staged/batch_id={batch_id}")
        replaced = replaced_rows(rows.where(F.col("change") == IMPROVED), batch_id)
        changes = rows.select(F.lit(1).alias("sign"), *STAGED_TRIP_COLUMNS)
        changes = changes.unionByName(replaced.select(F.lit(-1).alias("sign"), *STAGED_TRIP_COLUMNS))
        sign = F.col("sign")

        def signed_nulls(c):
            return F.sum(F.when(F.col(c).isNull(), sign).otherwise(0)).cast("bigint")

        delta = changes.groupBy("payment_type").agg(
            F.sum(sign).cast("bigint").alias("rows"),
            signed_nulls("pickup_datetime").alias("null_pickup"),
            signed_nulls("trip_distance").alias("null_distance"),
            signed_nulls("fare_amount").alias("null_fare"),
        )
        counts.apply(delta, batch_id)

    _run(spark, layout, run, best_copy_updates, [handle], "update", max_files_per_trigger)
    return _staged_check_rows(counts.current().where(F.col("rows") > 0))


def _staged_check_rows(snap: DataFrame) -> DataFrame:
    bad = F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(*PAYMENT_CODES)
    totals = snap.agg(
        F.coalesce(F.sum("null_pickup"), F.lit(0)).alias("c1"),
        F.coalesce(F.sum("null_distance"), F.lit(0)).alias("c2"),
        F.coalesce(F.sum("null_fare"), F.lit(0)).alias("c3"),
        F.coalesce(F.sum(F.when(F.col("payment_type").isNull(), F.col("rows"))), F.lit(0)).alias("c4"),
        F.count_if(bad).alias("f5"),
        F.coalesce(F.sum(F.when(bad, F.col("rows"))), F.lit(0)).alias("c5"),
    )
    rows = []
    for chk in DECLARED_CHECKS[:5]:
        n = chk.check_no
        failures = F.col("f5") if n == 5 else F.col(f"c{n}")
        rows.append(
            F.struct(
                F.lit(n).cast("int").alias("check_no"),
                F.lit(chk.model).alias("model"),
                F.lit(chk.column).alias("column_name"),
                F.lit(chk.kind).alias("check_name"),
                failures.cast("bigint").alias("failures"),
                F.col(f"c{n}").cast("bigint").alias("failing_rows"),
            )
        )
    report = totals.select(F.inline(F.array(*rows)))
    return report.withColumn("passed", F.col("failures") == 0)


def stream_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    layout, run = Layout.discover(spark, folder), new_run_folder(spark, "stream-quality")
    quality_counts_pass(spark, layout, run)
    return quality_counts_pass(spark, layout, run)


# --- landing rows per file -------------------------------------------------------------------


def load_counts_pass(spark: SparkSession, layout: Layout, run: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land new trip files in the raw table (one folder per micro-batch) and count rows per file."""
    counts = RunningAggregate(spark, f"{run}/counts", ["file_name"], ["row_count"])
    raw_root = f"{run}/raw_trips"

    def handle(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{raw_root}/batch_id={batch_id}")
        landed = spark.read.parquet(f"{raw_root}/batch_id={batch_id}")
        delta = landed.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count")
        )
        counts.apply(delta, batch_id)

    _run(spark, layout, run, lambda s: s, [handle], "append", max_files_per_trigger)
    return counts.current()


def stream_load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    layout, run = Layout.discover(spark, folder), new_run_folder(spark, "stream-load")
    load_counts_pass(spark, layout, run)
    return load_counts_pass(spark, layout, run)

"""Comparing the successive uploads of a landed trip file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.money import to_cents
from tripmart.schemas import RAW_TRIP_COLUMNS
from tripmart.sources.conform import conform_trips
from tripmart.sources.landing import BATCH_FOLDER, is_loadable_trip_file

UPLOAD = ["path", "modified_at"]


def upload_changes(notices: DataFrame, landed: DataFrame, folder_pattern: str = BATCH_FOLDER) -> DataFrame:
    """What each upload of an eligible file changed against the file's previous upload.

    Rows are compared on the 19 trip columns with their number of copies. Every
    distinct row is counted once per upload and then stands on both sides: as new in
    its own upload and as old in the next one. So one grouping by whole rows does the
    comparison, spread over all tasks however large a single file is.
    """
    by_time = Window.partitionBy("path").orderBy("modified_at")
    uploads = (
        notices.where(is_loadable_trip_file(F.col("path"), folder_pattern))
        .select(*UPLOAD)
        .distinct()
        .withColumn("previous", F.lag("modified_at").over(by_time))
        .withColumn("following", F.lead("modified_at").over(by_time))
    )
    rows = conform_trips(landed, keep=UPLOAD).groupBy(*UPLOAD, *RAW_TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.when(F.col("previous").isNotNull(), F.col("modified_at")).alias("upload"), none.alias("before"), F.col("copies").alias("after")),
        F.struct(F.col("following").alias("upload"), F.col("copies").alias("before"), none.alias("after")),
    )
    compared = (
        rows.join(uploads, UPLOAD)
        .select("path", *RAW_TRIP_COLUMNS, F.inline(sides))
        .where(F.col("upload").isNotNull())
        .groupBy("path", "upload", *RAW_TRIP_COLUMNS)
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    )
    gained = F.col("after") - F.col("before")
    totals = compared.groupBy("path", F.col("upload").alias("modified_at")).agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.sum(F.greatest(gained, none)).alias("rows_added"),
        F.sum(F.greatest(-gained, none)).alias("rows_removed"),
        F.sum(to_cents(F.col("total_amount")) * gained).cast("double").alias("revenue_change"),
    )
    restated = uploads.where(F.col("previous").isNotNull()).select(*UPLOAD)
    return restated.join(totals, UPLOAD, "left").fillna(0)

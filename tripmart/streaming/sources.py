"""Streaming reads of trip files and landing notices.

File streams keep a durable log of the files they took (in the query's
checkpoint), so a restarted query never takes a file twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import SOURCE_FILE
from tripmart.sources.conform import conform_trips, source_name

#: A file moved into a folder keeps its old modification time, and must be taken however old it is.
ANY_AGE = "36500d"


def file_stream(
    spark: SparkSession, folder: str, name_glob: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New Parquet files of one physical schema in a folder, matched by file-name glob.

    A match may also be a folder of part files.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name_glob}")


def trip_stream(
    spark: SparkSession,
    folder: str,
    sources: Sequence[tuple[str, object]],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Trip rows conformed to the raw schema (NaN and text markers NULL), with their file name.

    ``sources`` lists (file-name glob, physical schema) pairs; drifting files get
    their own stream and the conformed streams are unioned.
    """
    parts = []
    for glob, schema in sources:
        s = file_stream(spark, folder, glob, schema, max_files_per_trigger)
        s = s.withColumn(SOURCE_FILE, source_name())
        parts.append(conform_trips(s, null_markers=True, keep=[SOURCE_FILE]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

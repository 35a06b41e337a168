"""Where a landing folder keeps its inputs, and the raw relations read from them.

A landing folder holds the monthly trip files, the zone lookup (a CSV, or a
Parquet copy of its text cells) and the landing notices.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import models
from tripmart.sources.conform import read_trip_files
from tripmart.sources.zones import conform_zones, read_lookup_text, scan_zone_csv


#: Year of the trip files whose names give a month only.
UNDATED_YEAR = 2024


@dataclass(frozen=True)
class TripFile:
    name: str
    period: dt.date  # first day of the month the file covers


@dataclass(frozen=True)
class Layout:
    folder: str
    trip_files: tuple[TripFile, ...] = ()
    zone_file: str = "zone_lookup.parquet"
    notices_file: str = "landing_files.parquet"
    rows_file: str = "landing_rows.parquet"

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    @property
    def trip_paths(self) -> list[str]:
        return [self.path(f.name) for f in self.trip_files]

    @property
    def zone_path(self) -> str:
        return self.path(self.zone_file)

    @property
    def notices_path(self) -> str:
        return self.path(self.notices_file)

    def periods(self) -> dict[str, dt.date]:
        return {f.name: f.period for f in self.trip_files}

    @classmethod
    def discover(
        cls, spark: SparkSession, folder: str, pattern: str = "trips_*.parquet", year: int = UNDATED_YEAR, **kwargs
    ) -> Layout:
        """The layout of a folder with all its monthly trip files, earliest month first.

        A month is one Parquet file or a folder of part files. Which month it covers
        comes from a 'YYYY-MM' in its name, or from an English month abbreviation
        ('jan' ... 'dec') and ``year``; a name that tells no month is an error.
        """
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
        found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(root)
        names = [status.getPath().getName() for status in found or ()]
        if not names:
            raise FileNotFoundError(f"no trip files matching {pattern} in {folder}")
        months = sorted((month_of(n, year), n) for n in names)
        return cls(folder, trip_files=tuple(TripFile(n, month) for month, n in months), **kwargs)


# Month abbreviations as they appear in monthly file names.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def month_of(name: str, year: int | None = None) -> dt.date:
    """First day of the month a trip file covers, read from its name."""
    found = re.search(r"(\d{4})-(\d{2})", name)
    if found:
        return dt.date(int(found.group(1)), int(found.group(2)), 1)
    lowered = name.lower()
    for i, abbrev in enumerate(MONTHS):
        if re.search(rf"(^|[^a-z]){abbrev}([^a-z]|$)", lowered) and year is not None:
            return dt.date(year, i + 1, 1)
    raise ValueError(f"cannot tell which month {name} covers")


def raw_trips(
    spark: SparkSession, layout: Layout, null_markers: bool = True, with_source: bool = False
) -> DataFrame:
    """All trip files conformed to the raw schema, optionally with their source file name."""
    return read_trip_files(spark, layout.trip_paths, null_markers=null_markers, with_source=with_source)


def raw_zones(spark: SparkSession, layout: Layout) -> DataFrame:
    return conform_zones(read_lookup_text(spark, layout.zone_path))


def zone_lookup_typed(spark: SparkSession, layout: Layout) -> DataFrame:
    """The lookup read as its CSV would be: tokens NULL, inferred types."""
    return scan_zone_csv(spark, layout.zone_path)


def staged_trips(spark: SparkSession, layout: Layout) -> DataFrame:
    return models.stage_trips(raw_trips(spark, layout))


def staged_zones(spark: SparkSession, layout: Layout) -> DataFrame:
    return models.stage_zones(raw_zones(spark, layout))


def enriched_trips(spark: SparkSession, layout: Layout) -> DataFrame:
    return models.enrich_trips(staged_trips(spark, layout), staged_zones(spark, layout))


def facts(spark: SparkSession, layout: Layout) -> DataFrame:
    return models.trip_facts(enriched_trips(spark, layout))


def source_tables(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """The landed data files as stored (trip files) or as the CSV reads (zone lookup)."""
    out = {f.name.rsplit(".", 1)[0]: spark.read.parquet(layout.path(f.name)) for f in layout.trip_files}
    out[layout.zone_file.rsplit(".", 1)[0]] = zone_lookup_typed(spark, layout)
    return out

"""The zone lookup: CSV cells as text, pandas-style missing tokens, type inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.nulls import null_missing_tokens
from tripmart.schemas import RAW_ZONE_COLUMNS

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_lookup_text(spark: SparkSession, path: str) -> DataFrame:
    """The lookup's cells as text: a CSV with a header, or a Parquet copy of its cells.

    Empty CSV cells stay empty strings; quoting follows RFC 4180 (doubled quotes).
    """
    if path.endswith(".csv"):
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("nullValue", None)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    return spark.read.parquet(path)


def null_tokens(df: DataFrame) -> DataFrame:
    """Every string cell equal to a missing-value token becomes NULL; other text is kept byte for byte."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = null_missing_tokens(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _fits(c: Column, pattern: str, target: str) -> Column:
    return c.isNull() | (c.rlike(pattern) & c.try_cast(target).isNotNull())


def infer_text_types(df: DataFrame) -> dict[str, str]:
    """Infer bigint, double or string for each text column from its non-null cells (one scan).

    An all-NULL column is string.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return {}
    aggs = []
    for name in text_cols:
        c = F.col(f"`{name}`")
        aggs.append(F.count(c).alias(f"n_{name}"))
        aggs.append(F.bool_and(_fits(c, _INTEGER_TEXT, "bigint")).alias(f"i_{name}"))
        aggs.append(F.bool_and(_fits(c, _NUMBER_TEXT, "double")).alias(f"d_{name}"))
    row = df.agg(*aggs).first()
    types = {}
    for name in text_cols:
        if not row[f"n_{name}"]:
            types[name] = "string"
        elif row[f"i_{name}"]:
            types[name] = "bigint"
        elif row[f"d_{name}"]:
            types[name] = "double"
        else:
            types[name] = "string"
    return types


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns to the inferred types, keeping column order."""
    return df.select(
        *[
            (F.col(f"`{f.name}`").cast(types[f.name]) if f.name in types else F.col(f"`{f.name}`")).alias(
                f.name
            )
            for f in df.schema.fields
        ]
    )


def scan_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup as pandas would: header, missing tokens as NULL, inferred column types."""
    cells = null_tokens(read_lookup_text(spark, path))
    return apply_types(cells, infer_text_types(cells))


def conform_zones(cells: DataFrame) -> DataFrame:
    """Raw zone rows from the lookup's text cells: tokens NULL, LocationID as bigint from its digits."""
    cells = null_tokens(cells)
    by_lower = {f.name.lower(): f.name for f in cells.schema.fields}
    cols = []
    for name in RAW_ZONE_COLUMNS:
        src = by_lower.get(name.lower())
        c = F.col(f"`{src}`") if src else F.lit(None).cast("string")
        if name == "LocationID":
            c = F.coalesce(c.try_cast("bigint"), F.round(c.try_cast("double"), 0).try_cast("bigint"))
        cols.append(c.alias(name))
    return cells.select(*cols)


def zone_conflicts(raw_zones: DataFrame) -> DataFrame:
    """Every listing of a zone id that the lookup lists more than once, with the number of listings.

    Repeated ids are found with a grouped count (map-side combined) and their
    listings are fetched with a join, so no id's rows are gathered in one task.
    """
    repeated = (
        raw_zones.where(F.col("LocationID").isNotNull())
        .groupBy("LocationID")
        .agg(F.count(F.lit(1)).alias("listings"))
        .where(F.col("listings") > 1)
    )
    return raw_zones.join(repeated, "LocationID").select(
        F.col("LocationID").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        "service_zone",
        "listings",
    )

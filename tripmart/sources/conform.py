"""Conform trip files whose column types and name case drift to the raw trip schema.

Each file keeps its own physical schema; files are grouped by schema so that each
group is one multi-path scan, then every group is cast to the raw layout by
case-insensitive name and the groups are unioned. No row passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.nulls import TEXT_NULL_MARKERS
from tripmart.schemas import RAW_TRIP_FIELDS, SOURCE_FILE

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _convert(c: Column, source: T.DataType, target: T.DataType, null_markers: bool) -> Column:
    """Cast one file column to its raw type.

    Integral targets take whole doubles exactly and round others half away from
    zero; NaN becomes NULL. With null_markers, NaN in doubles and the text markers
    in strings become NULL as well.
    """
    if isinstance(source, T.StringType):
        if null_markers:
            c = F.when(~c.isin(*TEXT_NULL_MARKERS), c)
        if isinstance(target, T.StringType):
            return c
        if isinstance(target, T.LongType):
            return F.round(c.try_cast("double"), 0).try_cast("bigint")
        return c.try_cast(target)
    if isinstance(target, T.LongType):
        if isinstance(source, _INTEGRAL):
            return c.cast("bigint")
        d = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
        return F.round(d, 0).try_cast("bigint")
    if isinstance(target, T.DoubleType):
        d = c.cast("double")
        if null_markers and isinstance(source, _FRACTIONAL):
            d = F.nanvl(d, F.lit(None).cast("double"))
        return d
    if isinstance(target, T.TimestampNTZType):
        return c.cast("timestamp_ntz")
    return c.cast(target)


def source_name() -> Column:
    """The monthly file a scanned row comes from; part files carry the name of their month's folder."""
    path = F.col("_metadata.file_path")
    folder = F.nullif(F.regexp_extract(path, r"([^/]+\.parquet)/[^/]+$", 1), F.lit(""))
    return F.coalesce(folder, F.col("_metadata.file_name"))


def conform_trips(df: DataFrame, null_markers: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Select the 19 raw trip columns from a file's columns, matched by name ignoring case.

    A missing column becomes NULL. Columns named in ``keep`` are carried along unchanged.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for name, target in RAW_TRIP_FIELDS:
        field = by_lower.get(name.lower())
        if field is None:
            cols.append(F.lit(None).cast(target).alias(name))
        else:
            src = F.col(f"`{field.name}`")
            cols.append(_convert(src, field.dataType, target, null_markers).alias(name))
    return df.select(*cols, *[F.col(k) for k in keep])


#: Files whose footers are read at the same time.
FOOTER_READS = 16


def file_schemas(spark: SparkSession, paths: Sequence[str]) -> dict[str, T.StructType]:
    """The physical schema of each path, in path order.

    A footer is read by a small Spark task; many of them run at once, so that a
    long history of files does not wait for one after the other.
    """
    ordered = sorted(paths)
    with ThreadPoolExecutor(FOOTER_READS) as pool:
        return dict(zip(ordered, pool.map(lambda p: spark.read.parquet(p).schema, ordered)))


def group_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[tuple[T.StructType, list[str]]]:
    """Group paths by their physical schema (one footer read per path)."""
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for p, schema in file_schemas(spark, paths).items():
        groups.setdefault(schema.json(), (schema, []))[1].append(p)
    return list(groups.values())


def read_trip_files(
    spark: SparkSession, paths: Sequence[str], null_markers: bool = True, with_source: bool = True
) -> DataFrame:
    """Union of the trip files conformed to the raw schema.

    With ``with_source`` a ``source_file`` column names the monthly file or folder of each row.
    The result is independent of the order of ``paths``.
    """
    if not paths:
        raise ValueError("no trip files to read")
    parts = []
    for schema, group in group_by_schema(spark, paths):
        df = spark.read.schema(schema).parquet(*group)
        keep = []
        if with_source:
            df = df.withColumn(SOURCE_FILE, source_name())
            keep = [SOURCE_FILE]
        parts.append(conform_trips(df, null_markers=null_markers, keep=keep))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_drift(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per (file, raw column): the matching file column, its type and whether it drifts.

    Reads only file footers: the report is built from schemas, not rows.
    """
    rows = []
    for p, schema in file_schemas(spark, paths).items():
        by_lower = {f.name.lower(): f for f in schema.fields}
        file_name = p.rstrip("/").rsplit("/", 1)[-1]
        for name, target in RAW_TRIP_FIELDS:
            f = by_lower.get(name.lower())
            file_column = f.name if f else None
            file_type = f.dataType.simpleString() if f else None
            target_type = target.simpleString()
            drift = f is None or file_column != name or file_type != target_type
            rows.append((file_name, name, file_column, file_type, target_type, drift))
    schema = (
        "file_name string, column_name string, file_column string, file_type string, "
        "target_type string, drift boolean"
    )
    return spark.createDataFrame(rows, schema)


def upper_case_columns(df: DataFrame) -> DataFrame:
    """Every column name upper-cased, as the loader renames before inserting; values untouched."""
    return df.toDF(*[c.upper() for c in df.columns])

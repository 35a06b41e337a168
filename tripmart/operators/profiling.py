"""Distributed profiles of landed tables: shape, types, missing values and column summaries.

Each profile takes named tables ({name: DataFrame}) and returns one DataFrame.
Summaries that need only aggregates (counts, means, extremes) are narrow
aggregation passes over a few columns each. Quartiles and most-frequent values
start from each column's distinct values with their counts, so repeated values
shrink map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.clock import micros_to_ntz, ntz_to_micros
from tripmart.operators.quantiles import exact_quantiles_counted, interpolate
from tripmart.session import stored
from tripmart.sources.files import list_data_files, scan_by_extension

QUARTILES = (0.25, 0.5, 0.75)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _columns_of(spark: SparkSession, tables: Mapping[str, DataFrame], kinds) -> DataFrame:
    """(table_name, column_name) of the columns of the given kinds, from the schemas alone."""
    rows = [
        (t, f.name)
        for t, df in tables.items()
        for f in df.schema.fields
        if isinstance(f.dataType, kinds)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def _clean(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return F.nanvl(c.cast("double"), F.lit(None).cast("double"))
    return c


def profile_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    return _union(parts)


def profile_types(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column positions, names and types, read from the schemas without scanning rows."""
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def upper_case_names(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each column name and its upper-cased form, as the loader renames before inserting."""
    rows = [(name, i + 1, f.name, f.name.upper()) for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, upper_name string")


def profile_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values per column (NULL, or NaN in a float column); one pass per table."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            *[F.count_if(_clean(f).isNull()).alias(f"c{i}") for i, f in enumerate(fields)]
        )
        stacked = F.inline(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("null_count"))
                    for i, f in enumerate(fields)
                ]
            )
        )
        parts.append(counts.select(stacked).select(F.lit(name).alias("table_name"), "column_name", "null_count"))
    return _union(parts)


def value_counts(tables: Mapping[str, DataFrame], kinds, cast: str, transform=None) -> DataFrame:
    """(table_name, column_name, value, __c): each column's distinct non-missing values with counts.

    One grouped count per column, each reading just that column from the files
    and combining repeated values map-side; the small counted results are unioned.
    """
    parts = []
    for name, df in tables.items():
        for f in df.schema.fields:
            if not isinstance(f.dataType, kinds):
                continue
            v = _clean(f)
            v = transform(v) if transform else v.cast(cast)
            counted = (
                df.select(v.alias("value"))
                .where(F.col("value").isNotNull())
                .groupBy("value")
                .agg(F.count(F.lit(1)).alias("__c"))
            )
            parts.append(counted.select(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), "value", "__c"))
    return _union(parts)


# Columns summarised per aggregation. Whole-stage code generation stops above
# spark.sql.codegen.maxFields (100) fields, so a wide table is summarised in
# several narrow aggregations; over columnar files they read the same bytes in total.
COLUMNS_PER_PASS = 8


def wide_stats(tables: Mapping[str, DataFrame], kinds, stats, columns_per_pass: int = COLUMNS_PER_PASS) -> DataFrame:
    """``stats(col)`` for each selected column: one narrow aggregation per group of columns."""
    parts = []
    for name, df in tables.items():
        fields = [f for f in df.schema.fields if isinstance(f.dataType, kinds)]
        for start in range(0, len(fields), columns_per_pass):
            chunk = fields[start : start + columns_per_pass]
            aggs, structs = [], []
            for i, f in enumerate(chunk):
                named = stats(_clean(f))
                aggs += [expr.alias(f"{stat}_{i}") for stat, expr in named]
                structs.append(
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        *[F.col(f"{stat}_{i}").alias(stat) for stat, _ in named],
                    )
                )
            one = df.agg(*aggs)
            parts.append(one.select(F.inline(F.array(*structs))).select(F.lit(name).alias("table_name"), "*"))
    return _union(parts)


def profile_numeric(tables: Mapping[str, DataFrame], buckets: int | None = None) -> DataFrame:
    """count, mean, sample deviation, min, exact interpolated quartiles and max per numeric column."""

    def stats(c):
        d = c.cast("double")
        return [
            ("count", F.count(d)),
            ("mean", F.avg(d)),
            ("std", F.stddev_samp(d)),
            ("min", F.min(d)),
            ("max", F.max(d)),
        ]

    base = wide_stats(tables, NUMERIC_TYPES, stats)
    # The counts feed the range sketch, the range join and the prefix sums: compute them once.
    counts = stored(value_counts(tables, NUMERIC_TYPES, "double"), "value-counts")
    kwargs = {"buckets": buckets} if buckets else {}
    q = exact_quantiles_counted(counts, ["table_name", "column_name"], "value", QUARTILES, **kwargs)
    qcols = [
        interpolate(F.col(f"q{i}_lo"), F.col(f"q{i}_hi"), F.col(f"q{i}_frac")).alias(label)
        for i, label in enumerate(("p25", "p50", "p75"))
    ]
    quart = q.select("table_name", "column_name", *qcols)
    out = base.join(quart, ["table_name", "column_name"], "left")
    return out.select(
        "table_name",
        "column_name",
        "count",
        F.when(F.col("count") > 0, F.col("mean")).alias("mean"),
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def profile_timestamps(tables: Mapping[str, DataFrame], buckets: int | None = None) -> DataFrame:
    """count, mean, min, exact quartiles and max per timestamp column, as wall-clock values.

    Values are handled as wall-clock microseconds, so the session zone never shifts
    them; the mean and interpolated quartiles are floored to the microsecond.
    """
    kinds = (T.TimestampNTZType,)

    def stats(c):
        m = ntz_to_micros(c)
        return [
            ("count", F.count(m)),
            ("sum", F.sum(m.cast("decimal(38,0)"))),
            ("min", F.min(c)),
            ("max", F.max(c)),
        ]

    base = wide_stats(tables, kinds, stats)
    counts = stored(value_counts(tables, kinds, "bigint", transform=ntz_to_micros), "value-counts")
    kwargs = {"buckets": buckets} if buckets else {}
    q = exact_quantiles_counted(counts, ["table_name", "column_name"], "value", QUARTILES, **kwargs)
    qcols = []
    for i, label in enumerate(("p25", "p50", "p75")):
        lo, hi, frac = F.col(f"q{i}_lo"), F.col(f"q{i}_hi"), F.col(f"q{i}_frac")
        micros = lo + F.floor((hi - lo).cast("double") * frac).cast("bigint")
        qcols.append(micros_to_ntz(micros).alias(label))
    quart = q.select("table_name", "column_name", *qcols)
    out = base.join(quart, ["table_name", "column_name"], "left")
    n = F.col("count").cast("decimal(38,0)")
    mean_micros = F.when(F.col("count") > 0, _floor_div(F.col("sum"), n))
    return out.select(
        "table_name",
        "column_name",
        "count",
        micros_to_ntz(mean_micros).alias("mean"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def _floor_div(a, b):
    """floor(a / b) for decimals of scale 0, exact."""
    q = (a / b).cast("decimal(38,0)")  # may round either way
    q = F.when(q * b > a, q - 1).otherwise(q)
    q = F.when((q + 1) * b <= a, q + 1).otherwise(q)
    return q.cast("bigint")


def profile_categorical(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-missing count, distinct count, most frequent value (ties: smallest) and its count."""
    kinds = (T.StringType,)
    cols = _columns_of(spark, tables, kinds)
    per_value = value_counts(tables, kinds, "string").withColumnRenamed("__c", "n")
    summary = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("top"),
        F.max("n").alias("freq"),
    )
    # The column list has one row per text column: a bound set by the schemas.
    out = F.broadcast(cols).join(summary, ["table_name", "column_name"], "left")
    return out.select(
        "table_name",
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        "top",
        F.col("freq").cast("bigint").alias("freq"),
    )


def profile_directory(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Types, row counts and missing counts of every column of every table, in one result."""
    types = profile_types(spark, tables)
    shape = profile_shape(tables).select("table_name", "row_count")
    nulls = profile_null_counts(tables)
    return (
        types.join(shape, "table_name")
        .join(nulls, ["table_name", "column_name"])
        .select("table_name", "position", "column_name", "data_type", "row_count", "null_count")
    )


def preview_rows(df: DataFrame, n: int = 3) -> DataFrame:
    """The first n rows in stored order, with their row index; part files follow one another by name.

    Files are opened one by one until n rows are found, and a file is read only up to the
    last of them, so the work does not grow with the data.
    """
    rows: list[tuple] = []
    for path in sorted(df.inputFiles()):
        one = df.sparkSession.read.schema(df.schema).parquet(unquote(path))
        rows += [(len(rows) + k, *row) for k, row in enumerate(one.take(n - len(rows)))]
        if len(rows) >= n:
            break
    schema = T.StructType([T.StructField("row_index", T.IntegerType()), *df.schema.fields])
    return df.sparkSession.createDataFrame(rows, schema)


def profile_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """profile_directory over files read by their suffix, each with its own schema, named by base name."""
    tables = {p.rstrip("/").rsplit("/", 1)[-1].rsplit(".", 1)[0]: scan_by_extension(spark, p) for p in paths}
    return profile_directory(spark, tables)


def profile_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every Parquet and CSV file directly in a folder; a folder with none is an error."""
    names = [r.file_name for r in list_data_files(spark, folder).select("file_name").collect()]
    return profile_files(spark, [f"{folder.rstrip('/')}/{n}" for n in names])

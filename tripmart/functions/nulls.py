"""Missing-value handling: NaN, text null markers and CSV missing-value tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-cell strings that the trip loader treats as missing (pandas' renderings of NaN and NaT).
TEXT_NULL_MARKERS = ("nan", "NaT")

# The 19 cell values that pandas' CSV reader reads as missing by default.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other double, NULL included, is unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def null_text_markers(c: Column, markers=TEXT_NULL_MARKERS) -> Column:
    """A string equal, whole and exactly, to one of the markers becomes NULL."""
    return F.when(~c.isin(*markers) | c.isNull(), c)


def null_missing_tokens(c: Column) -> Column:
    """A CSV cell equal, whole and exactly, to a missing-value token becomes NULL."""
    return null_text_markers(c, MISSING_VALUE_TOKENS)


def normalize_nulls(df: DataFrame) -> DataFrame:
    """NaN in float columns and the text markers in string columns become NULL.

    Names, types and column order are kept; applying it twice changes nothing.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType))
        elif isinstance(field.dataType, T.StringType):
            c = null_text_markers(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def fill_unknown(c: Column, default: str = "Unknown") -> Column:
    """NULL, but not the empty string, becomes the default."""
    return F.coalesce(c, F.lit(default))

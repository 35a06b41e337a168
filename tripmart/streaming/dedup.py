"""Streaming deduplication that keeps the best copy of each trip key.

Spark's built-in streaming dedup keeps the first copy it sees; the staged trips
need the copy that sorts first, even when it arrives later. A streaming
aggregation keyed by the trip key keeps, in the state store, the minimum of a
struct that sorts like the survivor order (ascending, NULLs last) and carries
the micro-batch time the copy arrived in. It also keeps when the key was first
and last seen. In update mode each micro-batch emits the keys it touched, and
the batch time tells what changed:

* ``first_seen == last_seen``: a new trip;
* ``first_seen <  last_seen`` and the best copy arrived in this batch: an
  existing trip whose survivor improved;
* otherwise the key only received worse or identical copies: nothing changed.

Everything runs in the JVM with per-key state, so the work per micro-batch
grows with the batch, not with the history, and a key repeated in a third of
all rows is reduced map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.validity import filter_valid_trips
from tripmart.plans.models import rename_to_staged
from tripmart.schemas import STAGED_TRIP_COLUMNS, SURVIVOR_ORDER, TRIP_KEY

NEW = "new"
IMPROVED = "improved"


def _survivor_struct() -> Column:
    fields = []
    for i, c in enumerate(SURVIVOR_ORDER):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(c))
    fields.append(F.col("__arrived").alias("arrived"))
    return F.struct(*fields)


def best_copy_updates(raw_stream: DataFrame) -> DataFrame:
    """Per micro-batch, the touched trip keys with their current best copy and arrival times.

    Filtering comes first, so an invalid copy never displaces a valid one.
    """
    staged = rename_to_staged(filter_valid_trips(raw_stream))
    # The micro-batch time, projected first: aggregates take only deterministic inputs.
    staged = staged.withColumn("__arrived", F.current_timestamp())
    now = F.col("__arrived")
    return staged.groupBy(*TRIP_KEY).agg(
        F.min(_survivor_struct()).alias("best"),
        F.min(now).alias("first_seen"),
        F.max(now).alias("last_seen"),
    )


def changed_rows(updates: DataFrame) -> DataFrame:
    """Staged rows of the keys whose survivor changed in this batch, tagged 'new' or 'improved'.

    Update mode emits only keys touched in the batch, so each row's last_seen is
    the batch time: no batch-wide value is needed.
    """
    now = F.col("last_seen")
    changed = updates.where(F.col("best.arrived") == now)
    change = F.when(F.col("first_seen") == now, F.lit(NEW)).otherwise(F.lit(IMPROVED))
    cols = [F.col(c) if c in TRIP_KEY else F.col(f"best.{c}").alias(c) for c in STAGED_TRIP_COLUMNS]
    return changed.select(change.alias("change"), *cols)

"""Idempotent micro-batch sinks for signed changes.

Each micro-batch writes only its own folder ``batch_id=<n>`` and overwrites it
when the batch is replayed after a failure, so results are exactly-once although
``foreachBatch`` may run a batch twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def read_if_present(spark: SparkSession, root: str) -> DataFrame | None:
    """The batch folders written under root so far, or None before the first one."""
    try:
        return spark.read.parquet(root)
    except Exception as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Add a micro-batch's rows to a Parquet table; a replayed batch replaces its own rows."""
    rows.write.mode("overwrite").parquet(_batch_path(root, batch_id))


def latest_rows(batches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Each key's row from the last batch that has one, where a batch has a key once at most.

    One aggregation, combined before the shuffle; NULL key parts equal each other.
    """
    rest = [c for c in batches.columns if c not in (*key, "batch_id")]
    newest = F.max_by(F.struct(*rest), "batch_id")
    return batches.groupBy(*key).agg(newest.alias("newest")).select(*key, "newest.*")


class RunningAggregate:
    """A small grouped table kept current by adding each batch's signed deltas.

    Batch n reads the snapshot of the latest earlier batch, adds the deltas and
    writes snapshot n. The snapshot is bounded by the number of groups.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], measures: Sequence[str]):
        self.spark, self.root, self.keys, self.measures = spark, root, list(keys), list(measures)

    def _previous(self, batch_id: int) -> DataFrame | None:
        snaps = read_if_present(self.spark, self.root)
        if snaps is None:
            return None
        prior = snaps.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        if prior is None:
            return None
        return snaps.where(F.col("batch_id") == prior).select(*self.keys, *self.measures)

    def apply(self, deltas: DataFrame, batch_id: int) -> None:
        prev = self._previous(batch_id)
        both = deltas if prev is None else prev.unionByName(deltas)
        merged = both.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])
        merged.write.mode("overwrite").parquet(_batch_path(self.root, batch_id))

    def current(self) -> DataFrame:
        snaps = self.spark.read.parquet(self.root)
        last = snaps.agg(F.max("batch_id")).first()[0]
        return snaps.where(F.col("batch_id") == last).select(*self.keys, *self.measures)


STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Keyed state lives in RocksDB on local disk with durable checkpoints, not in executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_completion(
    changes: DataFrame,
    checkpoint: str,
    handlers: Sequence[Callable[[DataFrame, int], None]],
    output_mode: str = "append",
) -> None:
    """Process everything available now through the handlers, then stop.

    The checkpoint holds the stream's progress and state, so calling this again
    resumes where the previous run stopped.
    """

    def each_batch(df: DataFrame, batch_id: int) -> None:
        for handle in handlers:
            handle(df, batch_id)

    spark = changes.sparkSession
    chosen = spark.conf.get(STATE_STORE_PROVIDER, None)
    if chosen is None:
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)
    try:
        # The query copies the session's settings when it starts (and the checkpoint
        # keeps the provider for restarts), so the setting is only needed for start().
        query = (
            changes.writeStream.foreachBatch(each_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if chosen is None:
            spark.conf.unset(STATE_STORE_PROVIDER)
    query.awaitTermination()

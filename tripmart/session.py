"""Where durable intermediate data goes, and how lineage is cut."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that spark.checkpoint.dir names.

    Executors and the driver must all reach it, so no machine-local folder is
    ever chosen instead: a session without the setting gets an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that the driver and all executors share, "
            'for example SparkSession.builder.config("spark.checkpoint.dir", "hdfs:///data/checkpoints")'
        )
    return root.rstrip("/")


class ScratchTables:
    """Parquet tables that one run writes to cut lineage and share results between its steps.

    They survive lost executors, are read back column by column, and can be
    dropped as soon as no later step reads them.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/tripmart-scratch/{purpose}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write df as table `name` and continue from the stored rows."""
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote; other names are refused."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            self._written.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(conf).delete(path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Compute df once into a Parquet table under the shared checkpoint folder and continue from it.

    Used where one intermediate result feeds several branches of a plan: they
    read only the columns they need, and the loss of an executor costs nothing.
    """
    return ScratchTables(df.sparkSession, purpose).store(df, "rows")

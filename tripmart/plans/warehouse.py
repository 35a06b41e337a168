"""A versioned Parquet warehouse behind catalog tables.

Every write goes to a fresh folder ``<root>/<database>/<table>/v-<time>-<id>``.
``publish``, called only after all writes of a run succeeded, names the folders
that now count in one small manifest file. Writing that file is the switch: readers
that come through ``Warehouse.table`` see all tables of the run or none of them.
The catalog tables are repointed right after; if a run stops in between, the next
one finishes the job. A run that fails midway therefore leaves the previous
version of every table readable and no partial rows visible.

A table can also consist of parts, such as a fact with one for each month. A new version then
names new folders for the parts that changed and keeps those of the others, so an
update rewrites only what it touches. Appending is a new part beside the old ones. In
the catalog such a table is partitioned, with the part's name as its last column.

The root defaults to a folder inside the session's ``spark.checkpoint.dir``,
the shared folder a cluster names for durable intermediate data.
"""

from __future__ import annotations

import contextlib
import hashlib
import json
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from tripmart.session import checkpoint_root

WAREHOUSE_FOLDER = "tripmart-warehouse"
#: Catalog column with the name of a row's part.
PART = "table_part"
#: Trip ids are random digits, which only a codec with entropy coding makes smaller.
COMPRESSION = "zstd"
#: Parts that a task writes side by side; it sorts the rows of further ones.
OPEN_PARTS = 12
#: The folder of a table, or of each of its parts.
Version = str | dict[str, str]


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name under the checkpoint root that no other run uses."""
    return f"{checkpoint_root(spark)}/{WAREHOUSE_FOLDER}/runs/{purpose}-{_stamp()}"


def _stamp() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def _folders(version: Version) -> list[str]:
    return [version] if isinstance(version, str) else list(version.values())


def newest_folder(version: Version) -> str:
    """The version folder written last, which the catalog shows as the table's location."""
    written = {folder.split(f"/{PART}=")[0] for folder in _folders(version)}
    return max(written, key=lambda folder: folder.rpartition("/v-")[2])


def folder_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse of a landing folder, at the same place in every run."""
    path = folder.rstrip("/")
    name = f"{path.rpartition('/')[2]}-{hashlib.md5(path.encode()).hexdigest()[:12]}"
    return Warehouse(spark, f"{checkpoint_root(spark)}/{WAREHOUSE_FOLDER}/{name}")


class Warehouse:
    """Catalog databases backed by versioned Parquet folders."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{checkpoint_root(spark)}/{WAREHOUSE_FOLDER}").rstrip("/")
        self._made: set[str] = set()

    def _new_version(self, table: str) -> str:
        database, name = table.split(".")
        path = f"{self.root}/{database}/{name}/v-{_stamp()}"
        self._made.add(path)
        return path

    def write(self, df: DataFrame, table: str) -> str:
        """Write df as a new, unpublished version of table; returns its folder."""
        path = self._new_version(table)
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
        return path

    def write_parts(
        self,
        df: DataFrame,
        table: str,
        part: Column,
        watch: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        gather: bool = True,
    ) -> dict[str, str]:
        """Write df as new parts of table, named by the text column `part`; returns their folders.

        With ``gather``, the rows of a part are brought together and Spark sizes the files:
        small parts get one, large ones several. Without it, each task writes its own files and no row
        moves, which suits rows read from files that hold few parts each. Without rows
        there is one part, "empty". ``watch`` gets the rows as they go to the files, after the
        last shuffle, and may observe them.
        """
        path = self._new_version(table)
        rows = df.withColumn(PART, part)
        rows = watch(rows.hint("rebalance", PART) if gather else rows)
        with self._parts_side_by_side():
            rows.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(PART).parquet(path)
        folder, fs = self._path(path)
        names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
        if not names:
            df.write.parquet(f"{path}/{PART}=empty")
            names = [f"{PART}=empty"]
        return {name.partition("=")[2]: f"{path}/{name}" for name in names}

    @contextlib.contextmanager
    def _parts_side_by_side(self) -> Iterator[None]:
        """Let tasks write several parts at a time, so that they need not sort their rows by part first."""
        setting = "spark.sql.maxConcurrentOutputFileWriters"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, OPEN_PARTS)
        try:
            yield
        finally:
            self.spark.conf.set(setting, before)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table)

    def location(self, table: str) -> str | None:
        if not self.exists(table):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        return None

    def ensure_databases(self, *databases: str) -> None:
        """Create missing databases inside the warehouse root, not in the working directory."""
        for db in databases:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{_quote(f'{self.root}/{db}.db')}'")

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _folder(self, name: str):
        return self._path(f"{self.root}/{name}")

    def _manifests(self) -> Iterator[dict[str, Version]]:
        """What was published, latest first."""
        folder, fs = self._folder("manifests")
        files = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        for path in sorted((p for p in files if p.getName().endswith(".json")), key=lambda p: p.getName(), reverse=True):
            stream = fs.open(path)
            try:
                yield json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()

    def published(self) -> dict[str, Version]:
        """The current version of each published table, from the newest manifest."""
        return next(self._manifests(), {})

    def last_versions(self, keep: int = 2) -> dict[str, list[Version]]:
        """The last `keep` versions of each published table, the current one first."""
        found: dict[str, list[Version]] = {}
        for k, manifest in enumerate(self._manifests()):
            for table, version in manifest.items():
                known = found.setdefault(table, []) if k == 0 else found.get(table, [version])
                if version not in known and len(known) < keep:
                    known.append(version)
            if all(len(known) == keep for known in found.values()):
                break
        return found

    def remove_old_versions(self, keep: int = 2) -> None:
        """Delete what this object wrote and none of the last `keep` versions of any table uses.

        Running readers can go on with the version before the current one. Age decides
        nothing, and versions written by other runs are never touched. What a
        stopped run of this object left behind goes too, so call this between runs only.
        """
        used = {folder for versions in self.last_versions(keep).values() for v in versions for folder in _folders(v)}
        for made in sorted(self._made):
            path, fs = self._path(made)
            if made in used or not fs.exists(path):
                continue
            if any(folder.startswith(f"{made}/") for folder in used):
                for part in fs.listStatus(path):
                    if part.isDirectory() and f"{made}/{part.getPath().getName()}" not in used:
                        fs.delete(part.getPath(), True)
            else:
                fs.delete(path, True)
                self._made.discard(made)

    def publish(self, versions: Mapping[str, Version | None]) -> None:
        """Make these the current versions of their tables, all at once; None withdraws a table.

        Call only after every write of the run succeeded.
        """
        name = f"manifests/{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        draft, fs = self._folder(f"{name}.draft")
        out = fs.create(draft)
        current = {table: v for table, v in (self.published() | dict(versions)).items() if v is not None}
        out.write(bytearray(json.dumps(current).encode()))
        out.close()
        fs.rename(draft, self._folder(f"{name}.json")[0])
        self.repoint(versions)

    def finish_publishing(self) -> None:
        """Repoint the catalog tables that an interrupted run left at older versions."""
        self.repoint({t: version for t, version in self.published().items() if not self._at(t, newest_folder(version))})

    def _at(self, table: str, path: str) -> bool:
        location = self.location(table)
        return location is not None and location.removeprefix("file:") == path.removeprefix("file:")

    def repoint(self, versions: Mapping[str, Version | None]) -> None:
        """Point each catalog table at its folders, creating the table if it is missing."""
        self.ensure_databases(*{t.split(".")[0] for t in versions})
        for table, version in versions.items():
            if version is None:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                continue
            columns = self.read(version).schema
            parted = isinstance(version, dict)
            if parted:
                columns = columns.add(PART, "string")
            if not (self.exists(table) and self.spark.table(table).schema == columns):
                # New table, or a version whose columns changed: the catalog entry is replaced.
                # The table is external, so dropping the entry leaves every version folder in place.
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                listed = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in columns)
                by_part = f"PARTITIONED BY ({PART})" if parted else ""
                self.spark.sql(f"CREATE TABLE {table} ({listed}) USING parquet {by_part} LOCATION '{_quote(newest_folder(version))}'")
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{_quote(newest_folder(version))}'")
            if parted:
                self._repoint_parts(table, version)
            self.spark.sql(f"REFRESH TABLE {table}")

    def _repoint_parts(self, table: str, parts: dict[str, str]) -> None:
        name = lambda part: f"PARTITION ({PART} = '{_quote(part)}')"
        known = {r[0].partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        for part in known - set(parts):
            self.spark.sql(f"ALTER TABLE {table} DROP {name(part)}")
        for part in known & set(parts):
            self.spark.sql(f"ALTER TABLE {table} {name(part)} SET LOCATION '{_quote(parts[part])}'")
        if new := set(parts) - known:
            added = " ".join(f"{name(part)} LOCATION '{_quote(parts[part])}'" for part in sorted(new))
            self.spark.sql(f"ALTER TABLE {table} ADD {added}")

    def write_and_publish(self, frames: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write every frame as a new version, then publish them all together."""
        versions = {table: self.write(df, table) for table, df in frames.items()}
        self.publish(versions)
        return versions

    def read(self, version: Version, parts: Collection[str] | None = None) -> DataFrame:
        """The rows of a version, or of some of its parts; parts that it lacks have no rows."""
        folders = _folders(version)
        if parts is not None:
            folders = [folder for part, folder in version.items() if part in parts]
        return self.spark.read.parquet(*folders) if folders else self.read(version).where("false")

    def table(self, table: str) -> DataFrame:
        """The published version of a table, pinned to its current folders."""
        version = self.published().get(table)
        return self.read(version) if version else self.spark.table(table)

    def row_count(self, table: str) -> int:
        return self.table(table).count()

"""Versioned Parquet tables with idempotent writes.

Each write atomically creates an immutable ``<path>/version=<n>`` directory. Streaming jobs use the
micro-batch ID as the version, so replaying a committed batch is a no-op. Append-only, snapshot and
upsert tables differ only in how versions are merged. Like a streaming checkpoint, a table requires
a file system with atomic rename and a single writer at a time.
"""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import KW_ONLY, dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import StructType

from eventlens.sinks import files

VERSION_PREFIX = "version="


@dataclass(eq=False)
class Table:
    """An append-only table, read as the union of all its versions.

    ``outputs`` maps names to SQL predicates. Each output is stored in its own directory and can be
    read separately. Tables with the same ``path`` and different ``part`` values are written with
    :func:`write_tables_atomic`.
    """

    spark: SparkSession
    path: str
    _: KW_ONLY
    part: str = ""
    outputs: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    _own_versions: set[int] = field(default_factory=set, init=False)
    _known_schema: StructType | None = field(default=None, init=False)

    @property
    def name(self) -> str:
        return self.part or self.path.rpartition("/")[2]

    @property
    def subfolder(self) -> str:
        """The subdirectory that holds this table's files within a version."""
        return self.part

    def folder(self, version: int) -> str:
        """Return the directory path of ``version``."""
        return f"{self.path}/{VERSION_PREFIX}{version}"

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        dir_names = (
            n
            for n in files.list_dir(self.spark, self.path)
            if n.startswith(VERSION_PREFIX)
        )
        return sorted(int(name.removeprefix(VERSION_PREFIX)) for name in dir_names)

    def write(self, df: DataFrame, version: int | None = None) -> bool:
        """Write ``df`` as ``version`` (default: the next one). Return False if it already exists.

        Also deletes superseded versions written by this instance once they are past retention.
        """
        if version is not None and files.exists(self.spark, self.folder(version)):
            return False
        expired_versions = (
            self._own_versions.intersection(self._superseded())
            if self._own_versions
            else ()
        )
        self._own_versions.add(write_tables_atomic({self: df}, version))
        for expired_version in expired_versions:
            files.remove(self.spark, self.folder(expired_version))
            self._own_versions.remove(expired_version)
        return True

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        df = self.stored()
        if df is None:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        return df

    def read_output(self, name: str) -> DataFrame:
        """Read the current rows of the named output."""
        return self.read().filter(self.outputs[name])

    def read_version(self, version: int) -> DataFrame:
        """Read only the rows written in ``version``."""
        return self._load([version])

    def stored(self, before: int | None = None) -> DataFrame | None:
        """Read the table, optionally using only versions earlier than ``before``.

        Return None if there are no matching versions.
        """
        versions = [v for v in self.versions() if before is None or v < before]
        return self._combine(self._needed(versions)) if versions else None

    def save_files(self, df: DataFrame, folder: str, version: int) -> None:
        """Write a version's data files to a staging directory not yet visible to readers."""
        writer = df.write
        if self.outputs:
            output_exprs = (
                when(expr(condition), name) for name, condition in self.outputs.items()
            )
            writer = df.withColumn("output", coalesce(*output_exprs)).write.partitionBy(
                "output"
            )
        writer.format(self.file_format).save(folder)
        if self.outputs and not any(
            "=" in name for name in files.list_dir(self.spark, folder)
        ):
            # An empty partitioned write produces no data files to infer the schema from.
            df.limit(0).write.format(self.file_format).save(folder, mode="append")
        if self.file_format == "parquet":
            self._known_schema = df.schema

    def _needed(self, versions: Sequence[int]) -> Sequence[int]:
        return versions

    def _superseded(self) -> set[int]:
        return set()

    def _combine(self, versions: Sequence[int]) -> DataFrame:
        return self._load(versions)

    def _load(self, versions: Sequence[int]) -> DataFrame:
        paths = [f"{self.folder(version)}/{self.subfolder}" for version in versions]
        reader = self.spark.read.option("recursiveFileLookup", True)
        return reader.load(paths, self.file_format, self._known_schema)


class SnapshotTable(Table):
    """A table that each write overwrites: reads return only the latest version."""

    def _needed(self, versions: Sequence[int]) -> Sequence[int]:
        return versions[-1:]

    def _superseded(self) -> set[int]:
        return set(self.versions()[:-1])


@dataclass(eq=False)
class UpsertTable(Table):
    """A merge-on-read upsert table: rows written for a key replace all earlier rows for that key.

    Each write stores a delta of the changed keys. Once ``compact_after`` versions accumulate, the
    next write compacts the whole table into one version, so readers can skip older ones.
    """

    keys: Sequence[str]
    compact_after: int = 32

    def read_version(self, version: int) -> DataFrame:
        return self._load([version]).filter(col("_version") == version).drop("_version")

    def save_files(self, df: DataFrame, folder: str, version: int) -> None:
        df = df.withColumn("_version", lit(version).cast("long"))
        active_versions = self._needed(self.versions())
        if len(active_versions) < self.compact_after:
            super().save_files(df, folder, version)
        else:
            compacted_df = self._newest(self._load(active_versions).unionByName(df))
            super().save_files(compacted_df, folder, version)
            files.write_text_atomic(self.spark, f"{folder}/_COMPACTED", "")

    def _needed(self, versions: Sequence[int]) -> Sequence[int]:
        for index in range(len(versions) - 1, 0, -1):
            marker_path = f"{self.folder(versions[index])}/{self.subfolder}/_COMPACTED"
            if files.exists(self.spark, marker_path):
                return versions[index:]
        return versions

    def _superseded(self) -> set[int]:
        # Retain extra versions so readers that started before the last compaction can finish.
        versions = self.versions()
        return set(versions[: -2 * self.compact_after]).difference(
            self._needed(versions)
        )

    def _combine(self, versions: Sequence[int]) -> DataFrame:
        df = self._load(versions)
        return (self._newest(df) if len(versions) > 1 else df).drop("_version")

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_version = F.max("_version").over(Window.partitionBy(*self.keys))
        return (
            df.withColumn("_newest", latest_version)
            .filter("_version = _newest")
            .drop("_newest")
        )


def write_tables_atomic(
    dfs_by_table: Mapping[Table, DataFrame], version: int | None = None
) -> int:
    """Atomically write tables that share a path as a single version, and return that version."""
    first_table = next(iter(dfs_by_table))
    if any(table.path != first_table.path for table in dfs_by_table):
        raise ValueError("tables written together must be parts of the same path")
    if version is None:
        version = max(first_table.versions(), default=-1) + 1
    with files.staged(first_table.spark, first_table.folder(version)) as staging_path:

        def stage_table(table: Table) -> None:
            table.save_files(
                dfs_by_table[table], f"{staging_path}/{table.subfolder}", version
            )

        if len(dfs_by_table) == 1:
            stage_table(first_table)
        else:
            with ThreadPoolExecutor(len(dfs_by_table)) as pool:
                list(
                    pool.map(
                        inheritable_thread_target(first_table.spark)(stage_table),
                        dfs_by_table,
                    )
                )
    return version


def save_snapshot(df: DataFrame, path: str) -> SnapshotTable:
    """Overwrite the snapshot table at ``path`` with ``df``."""
    table = SnapshotTable(df.sparkSession, path)
    table.write(df)
    return table

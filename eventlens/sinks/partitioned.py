"""Tables partitioned by day or hour, so jobs access only the partitions they need."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from eventlens.sinks import files
from eventlens.sinks.tables import Table


@dataclass(eq=False)
class PartitionedTable(Table):
    """An append-only table partitioned on ``by``, a low-cardinality, non-null column."""

    by: str

    @property
    def subfolder(self) -> str:
        # Partition discovery requires every directory under the table root to be named key=value.
        return self.part and f"part={self.part}"

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions whose values appear in ``df``, pruning all others."""
        partition_values = df.agg(collect_set(self._partition_name())).first()[0]
        return self.read().filter(self._partition_name().isin(partition_values))

    def save_files(self, df: DataFrame, folder: str, version: int) -> None:
        df.hint("rebalance", self.by).write.partitionBy(self.by).parquet(folder)
        # An empty partitioned write produces no data files to infer the schema from.
        files.write_text_atomic(self.spark, f"{folder}/_SCHEMA", df.schema.json())

    def _partition_name(self) -> Column:
        return col(self.by).cast("string")

    def _load(self, versions: Sequence[int]) -> DataFrame:
        paths = [f"{self.folder(version)}/{self.subfolder}" for version in versions]
        schema_json = files.read_text(self.spark, f"{paths[-1]}/_SCHEMA")
        schema = StructType.fromJson(json.loads(schema_json))
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)


class PartitionedSnapshot(PartitionedTable):
    """A table that each write overwrites, with support for single-partition overwrites."""

    def replace_partition(self, partition_value: str, df: DataFrame) -> None:
        """Overwrite one partition with the matching rows of ``df``, emptying it if none match."""
        version = max(self.versions(), default=-1) + 1
        with files.staged(self.spark, self.folder(version)) as staging_path:
            partition_df = df.filter(self._partition_name() == partition_value)
            self.save_files(partition_df, f"{staging_path}/{self.subfolder}", version)
            files.write_text_atomic(
                self.spark, f"{staging_path}/_REPLACES", partition_value
            )

    def _combine(self, versions: Sequence[int]) -> DataFrame:
        overwrites: dict[str, int] = {}
        for version in reversed(versions):
            marker_path = f"{self.folder(version)}/_REPLACES"
            if not files.exists(self.spark, marker_path):
                base_df = self._load([version]).filter(
                    ~self._partition_name().isin(list(overwrites))
                )
                return (
                    base_df.union(self._load(list(overwrites.values())))
                    if overwrites
                    else base_df
                )
            overwrites.setdefault(files.read_text(self.spark, marker_path), version)
        return self._load(list(overwrites.values()))

"""Plain partitioned Parquet tables with idempotent updates, so batches can be replayed safely."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthline.io.paths import exists, get_commit_time, list_names
from hearthline.io.tables import create_local_dataframe
from hearthline.session import run_concurrently

COMPACT_AFTER_BATCHES = 16


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by a low-cardinality column, such as the month.

    A ``small`` table has few rows per partition and is written as one file per partition.
    Otherwise, Spark splits large partitions across as many tasks as needed.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str
    small: bool = False

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        """The declared column names."""
        return self._fields.names

    def touched_by(self, rows: DataFrame) -> list:
        """Return the sorted distinct partition values in ``rows``."""
        return sorted(
            value for (value,) in rows.select(self.partition).distinct().collect()
        )

    def not_stored(self, partitions: Iterable) -> list:
        """Return the given partitions that do not exist in storage yet."""
        existing_dirs = set(self._folders())
        return [
            value for value in partitions if self._folder(value) not in existing_dirs
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in others."""
        partition_dirs = self._folders()
        if partitions is not None:
            partition_dirs = sorted(
                set(partition_dirs) & set(map(self._folder, partitions))
            )
        if not partition_dirs:
            return create_local_dataframe(self.spark, [], self.schema)
        paths = [f"{self.path}/{partition_dir}" for partition_dir in partition_dirs]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.columns)

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(rows, "static", [self.partition])

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._write(rows, "dynamic", [self.partition])

    def append_batch(self, batch_id: int, rows: DataFrame) -> None:
        """Append rows in their own ``batch`` subpartitions, which are overwritten on replay."""
        self._write(
            rows.withColumn("batch", F.lit(batch_id)),
            "dynamic",
            [self.partition, "batch"],
        )

    def merge(
        self,
        batch_id: int | str,
        updates_df: DataFrame,
        partitions: Sequence,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Merge updates with the existing rows of their partitions and return the merged rows.

        The result is fully staged before any partition is overwritten. A batch replayed after an
        interruption republishes its staged rows, so it never reads a table that was left
        partially overwritten.
        """
        staged_df = self._staged(batch_id)
        if staged_df is None:
            if not partitions:
                return self.read([])
            union_df = self.read(partitions).unionByName(
                updates_df.select(*self.columns)
            )
            staged_df = self._stage(batch_id, merge_fn(union_df))
        self.replace_partitions(staged_df)
        return staged_df

    def compact(
        self,
        batch_id: int,
        partitions: Sequence,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact earlier batches into one in each given partition that has reached the threshold.

        Call this before the batch reads or appends. The result is staged, as in :meth:`merge`.
        """
        staged_df = self._staged(batch_id)
        to_compact = [
            value
            for value in partitions
            if self._batches(value) >= COMPACT_AFTER_BATCHES
        ]
        if staged_df is None and to_compact:
            compacted_df = merge_fn(
                self.read(to_compact).where(F.col("batch") < batch_id)
            )
            staged_df = self._stage(
                batch_id, compacted_df.withColumn("batch", F.lit(batch_id - 1))
            )
        if staged_df is not None:
            rewrites = [
                partial(self._rewrite, value, staged_df)
                for value in self.touched_by(staged_df)
            ]
            run_concurrently(self.spark, *rewrites)

    def _batches(self, value: object) -> int:
        return len(
            list_names(self.spark, f"{self.path}/{self._folder(value)}", "batch=")
        )

    def _rewrite(self, value: object, rows: DataFrame) -> None:
        """Overwrite all ``batch`` subpartitions of one partition."""
        data_schema = StructType(
            [field for field in self._fields if field.name != self.partition]
        )
        partition_dir = f"{self.path}/{self._folder(value)}"
        subtable = replace(
            self, path=partition_dir, schema=data_schema.toDDL(), partition="batch"
        )
        subtable.replace_all(rows.where(F.col(self.partition) == value))

    def _staged(self, batch_id: int | str) -> DataFrame | None:
        staging_dir = f"{self.path}_staging"
        batch_dir = f"{staging_dir}/staged_for={batch_id}"
        if get_commit_time(self.spark, staging_dir) and exists(self.spark, batch_dir):
            return self.spark.read.schema(self.schema).parquet(batch_dir)
        return None

    def _stage(self, batch_id: int | str, rows: DataFrame) -> DataFrame | None:
        batch_df = rows.to(self._fields).withColumn("staged_for", F.lit(batch_id))
        writer = batch_df.write.partitionBy("staged_for").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(f"{self.path}_staging", mode="overwrite")
        return self._staged(batch_id)

    def _write(
        self, rows: DataFrame, overwrite_mode: str, partition_cols: Sequence[str]
    ) -> None:
        rows = rows.select(*self.columns)
        if self.small:
            rows = rows.repartition(
                self.spark.sparkContext.defaultParallelism, self.partition
            )
        else:
            rows = rows.hint("rebalance", self.partition)
        writer = rows.write.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path, mode="overwrite")

    def _folder(self, value: object) -> str:
        return f"{self.partition}={value}"

    def _folders(self) -> list[str]:
        return list_names(self.spark, self.path, f"{self.partition}=")

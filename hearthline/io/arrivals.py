"""Incremental ingestion of a file-based feed in arrival order, resumable across batch runs."""

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthline.io import paths
from hearthline.io.tables import write_table

FILES_PER_INTAKE = 10_000
_FILE_COLUMNS = "path string, length bigint, modificationTime timestamp"


@dataclass(frozen=True)
class IncrementalFileSource:
    """A Parquet file source that tracks processed files in a checkpoint directory.

    New files are grouped into an intake, read once, and staged in partitions by ``received_at``
    range; each partition is a batch. New data is detected by file rather than by watermark, so
    late-arriving rows are never dropped. Modified files are ingested again. An incomplete batch
    is replayed on the next run with the same id and the same rows.
    """

    spark: SparkSession
    feed_path: str
    schema: StructType
    progress_dir: str

    def started(self) -> bool:
        """Return whether any file has been recorded for ingestion."""
        return bool(paths.get_commit_time(self.spark, self._ledger(0)))

    def for_each_batch(
        self, func: Callable[[DataFrame, str], None], count: int
    ) -> None:
        """Call ``func(df, batch_id)`` on pending rows, in ``count`` equal time ranges per intake."""
        if count < 1:
            raise ValueError(f"The feed needs at least one batch, not {count}")
        marker_dir = f"{self.progress_dir}/finished"
        completed = set(paths.list_names(self.spark, marker_dir))
        for intake in itertools.count(sum(name.isdigit() for name in completed)):
            files = self._files_of(intake)
            if not files:
                return
            intake_dir = self._stage(intake, files, count)
            for partition in paths.list_names(self.spark, intake_dir):
                batch_id = f"{intake}-{partition.removeprefix('slice=')}"
                if batch_id not in completed:
                    func(
                        self.spark.read.schema(self.schema).parquet(
                            f"{intake_dir}/{partition}"
                        ),
                        batch_id,
                    )
                    paths.touch(self.spark, f"{marker_dir}/{batch_id}")
            paths.touch(self.spark, f"{marker_dir}/{intake}")

    def _ledger(self, intake: int) -> str:
        return f"{self.progress_dir}/files/{intake}"

    def _new_files(self, intake: int) -> DataFrame:
        """List the oldest files not in any earlier intake, without reading their contents."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(self.feed_path).select(
            "path", "length", "modificationTime"
        )
        if intake:
            seen_df = self.spark.read.schema(_FILE_COLUMNS).parquet(
                *map(self._ledger, range(intake))
            )
            files_df = files_df.join(seen_df, files_df.columns, "left_anti")
        return files_df.orderBy("modificationTime", "path").limit(FILES_PER_INTAKE)

    def _files_of(self, intake: int) -> list[str]:
        """Return an intake's file paths, recording them in a manifest before any is read."""
        manifest = self._ledger(intake)
        if not paths.get_commit_time(self.spark, manifest):
            files_df = self._new_files(intake)
            if not files_df.take(1):
                return []
            write_table(files_df, manifest)
        return [
            row.path
            for row in self.spark.read.schema(_FILE_COLUMNS).parquet(manifest).collect()
        ]

    def _stage(self, intake: int, files: list[str], count: int) -> str:
        """Overwrite the staging directory with an intake's rows, partitioned by time slice."""
        staging_dir = f"{self.progress_dir}/staged"
        intake_dir = f"{staging_dir}/intake={intake}"
        if paths.get_commit_time(self.spark, staging_dir) and paths.exists(
            self.spark, intake_dir
        ):
            return intake_dir
        reader = self.spark.read.schema(self.schema)
        if paths.is_directory(self.spark, self.feed_path):
            reader = reader.option("basePath", self.feed_path)
        df = reader.parquet(*map(paths.literal, files))
        start, end = df.agg(F.min("received_at"), F.max("received_at")).first()
        bounds = (
            [start + (end - start) * i // count for i in range(1, count)]
            if start
            else []
        )
        slice_sql = " + ".join(
            ["0", *[f"if(received_at > TIMESTAMP_NTZ '{ts}', 1, 0)" for ts in bounds]]
        )
        partition_cols = {
            "intake": F.lit(intake),
            "slice": F.format_string("%06d", F.expr(slice_sql)),
        }
        writer = df.withColumns(partition_cols).write.partitionBy(*partition_cols)
        writer.option("partitionOverwriteMode", "static").parquet(
            staging_dir, mode="overwrite"
        )
        return intake_dir

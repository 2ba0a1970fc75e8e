"""Helpers for reading input tables as streams and running streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hearthline.io.tables import read_table
from hearthline.schema import TABLE_SCHEMAS

_BATCH_BYTES_PER_CORE = 512 << 20
# By default, Spark silently skips files over a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 0
) -> DataFrame:
    """Validate an input table's columns, then read it as a file stream with its declared schema.

    Unless ``files_per_batch`` is set, the batch size limit scales with the cluster's parallelism.
    """
    read_table(spark, data_dir, name)
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_SCHEMAS[name].items()
    )
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def run_stream(
    writer: DataStreamWriter, out_dir: str, name: str, poll_every: str = ""
) -> None:
    """Process all available data and return, or run until stopped if ``poll_every`` is set.

    The checkpoint is stored under ``out_dir``, so a later run with the same directory resumes from it.
    """
    trigger = {"processingTime": poll_every} if poll_every else {"availableNow": True}
    query = writer.trigger(**trigger).start(
        checkpointLocation=f"{out_dir}/progress/{name}"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

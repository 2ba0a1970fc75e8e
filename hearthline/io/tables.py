"""Parquet table I/O: validated input reads, and writes that return the persisted data."""

import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.schema import TABLE_SCHEMAS
from hearthline.session import resolve_output_dir, setting

_CACHE_LOCK = threading.Lock()


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise a ``ValueError`` listing any required columns missing from the DataFrame."""
    actual_cols = set(df.columns)
    missing = [name for name in required if name not in actual_cols]
    if missing:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")


@contextmanager
def expecting(path: str) -> Iterator[None]:
    """Convert Spark's missing-input errors to a ``FileNotFoundError`` that includes the path."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"No input found at {path}") from None
        raise


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] | None = None
) -> DataFrame:
    """Read an input table and check for the ``required`` columns (default: all in its schema)."""
    path = table_path(data_dir, name)
    with expecting(path):
        df = spark.read.parquet(path)
    require_columns(df, TABLE_SCHEMAS[name] if required is None else required, name)
    return df


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back to avoid recomputation."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_rejects(rejected_df: DataFrame, out_dir: str, name: str) -> None:
    """Write rejected rows and their rejection reasons to ``rejects/<name>``."""
    write_table(rejected_df, f"{out_dir}/rejects/{name}")


def write_and_split_rejects(rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows once, partitioned by whether ``reason`` is null, and return (valid, rejected)."""
    labeled_df = rows.selectExpr(
        "*", "if(reason IS NULL, 'usable', 'rejected') AS outcome"
    )
    writer = labeled_df.write.partitionBy("outcome").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite")
    stored_df = rows.sparkSession.read.schema(labeled_df.schema).parquet(path)
    is_valid = stored_df["outcome"] == "usable"
    return stored_df.where(is_valid).drop("outcome"), stored_df.where(~is_valid).drop(
        "outcome"
    )


def checkpoint_table(
    rows: DataFrame, out_dir: str | None = None, name: str = "rows"
) -> DataFrame:
    """Truncate lineage by materializing to a table that survives executor loss.

    The table is written to ``<out_dir>/work/<name>``; ``out_dir`` defaults to the shared directory.
    """
    return write_table(
        rows, f"{resolve_output_dir(rows.sparkSession, out_dir)}/work/{name}"
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small local data, such as fitted weights, without running a task."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    # Spark reads this config at persist time; without it, small shuffle partitions aren't coalesced.
    config_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with _CACHE_LOCK, setting(rows.sparkSession, config_key, True):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

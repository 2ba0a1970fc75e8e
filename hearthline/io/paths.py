"""Path helpers built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, directory: str, prefix: str = "") -> list[str]:
    """Return the sorted child names starting with ``prefix``; empty if the directory is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or ``None`` if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def get_commit_time(spark: SparkSession, directory: str) -> int | None:
    """Return the timestamp of a directory's ``_SUCCESS`` marker, or ``None`` if uncommitted."""
    return get_modification_time(spark, f"{directory}/_SUCCESS")


def is_spark_output(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a directory containing partial or complete Spark output."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return any(
        fs.globStatus(hadoop_path.suffix(f"/{name}"))
        for name in ("_temporary", "part-*")
    )


def require_committed(spark: SparkSession, directory: str) -> str:
    """Return the directory, or raise ``FileNotFoundError`` if it is missing or uncommitted."""
    if get_commit_time(spark, directory) is None:
        raise FileNotFoundError(f"No finished output at {directory}")
    return directory


def get_input_size_bytes(df: DataFrame, max_files: int) -> int | None:
    """Return the total size of the input files; ``None`` if there are none or over ``max_files``."""
    spark = df.sparkSession
    # Keep the file list in the JVM until it is known to be small.
    files = df._jdf.inputFiles()
    if not 0 < len(files) <= max_files:
        return None
    resolved_paths = (_get_fs_and_path(spark, unquote(file)) for file in files)
    return sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )

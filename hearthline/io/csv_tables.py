"""CSV interchange between stages and tools, preserving precision, whitespace and line breaks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import csv_text
from hearthline.functions.text import quoted
from hearthline.io.tables import cached, expecting, create_local_dataframe

# Null markers used by spreadsheets, databases and statistics packages.
MISSING_VALUES = (
    "",
    "#N/A",
    "<NA>",
    "N/A",
    "n/a",
    "NA",
    "NaN",
    "nan",
    "None",
    "NULL",
    "null",
)
MAX_LAYOUTS = 1_000
_MAX_BROADCAST_FILES = 50_000

_DIALECT = {"header": True, "escape": '"', "dateFormat": "yyyy-MM-dd"}

_WRITE_OPTIONS = _DIALECT | {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable, so read parallelism depends on the file count.
    "maxRecordsPerFile": 1_000_000,
}

_READ_OPTIONS = _DIALECT | {
    "recursiveFileLookup": True,
    # Unquoted empty fields are always null; this keeps quoted empty fields as empty strings.
    "nullValue": "\0",
}


def write_csv(rows: DataFrame, path: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the CSV directory at ``path`` and return a DataFrame that reads it back.

    With ``order_by``, rows are sorted globally across the part files, nulls last.
    """
    if order_by:
        rows = rows.orderBy(*map(F.asc_nulls_last, order_by))
    rows.write.options(**_WRITE_OPTIONS).csv(path, mode="overwrite")
    reader = rows.sparkSession.read.schema(rows.schema).options(**_READ_OPTIONS)
    return reader.csv(path, multiLine=True)


def read_csv_text(spark: SparkSession, path: str, *, line_breaks: bool) -> DataFrame:
    """Read a CSV file, or a directory of files sharing a header, with all columns as strings."""
    reader = spark.read.options(**_READ_OPTIONS)
    with expecting(path):
        return reader.csv(path, multiLine=line_breaks, enforceSchema=False)


def cast_columns(columns: Mapping[str, str]) -> list[Column]:
    """Cast strings to their declared types. Non-string types treat ``MISSING_VALUES`` as null."""
    null_markers = ", ".join(map(repr, MISSING_VALUES))
    casts = []
    for name, dtype in columns.items():
        expr = quoted(name)
        expr = (
            expr
            if dtype == "string"
            else f"if({expr} IN ({null_markers}), NULL, {expr})"
        )
        casts.append(F.expr(f"CAST({expr} AS {dtype})").alias(name))
    return casts


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Mapping[str, str],
    *,
    line_breaks: bool,
) -> DataFrame:
    """Read the declared columns from all files in one scan and cast them to their types.

    Columns are resolved against each file's header, so order and extra columns do not matter.
    Raises ``FileNotFoundError`` for a missing path and ``ValueError`` for missing columns.
    ``line_breaks`` allows line breaks in quoted fields, but makes files non-splittable.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    with cached(_headers(spark, paths)) as headers:
        layouts = _validate_headers(headers, paths, columns)
        num_files = sum(layout.files for layout in layouts)
        mapping_df = (
            _build_column_mapping(headers, columns, num_files)
            if len(layouts) > 1
            else None
        )

    raw_cols = [f"_{i}" for i in range(max(len(layout.header) for layout in layouts))]
    reader = spark.read.schema(", ".join(f"{name} string" for name in raw_cols))
    raw_df = reader.options(**_READ_OPTIONS).csv(paths, multiLine=line_breaks)
    if mapping_df is None:
        selected_cols = [raw_cols[layouts[0].header.index(name)] for name in columns]
    else:
        raw_df = raw_df.withColumn("file", F.col("_metadata.file_path")).join(
            mapping_df, "file"
        )
        selected_cols = [
            F.elt(F.col("places")[i], *raw_cols) for i in range(len(columns))
        ]
    return raw_df.select(*selected_cols).toDF(*columns).select(*cast_columns(columns))


def _headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the ``header`` of each ``file``, parsed from its first non-blank line."""
    with expecting(", ".join(paths)):
        lines_df = spark.read.text(paths, recursiveFileLookup=True)
    # One task reads a file's first split, in order, so its first row is the file's first line.
    first_split_df = lines_df.where(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    )
    header = F.transform(
        csv_text.split_fields(F.first("value")), csv_text.unquote
    ).alias("header")
    return first_split_df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        header
    )


def _validate_headers(
    headers: DataFrame, paths: list[str], columns: Mapping[str, str]
) -> list[Row]:
    """Validate and return each distinct ``header`` with a sample ``file`` and a ``files`` count."""
    counts_df = headers.groupBy("header").agg(
        F.min("file").alias("file"), F.count("*").alias("files")
    )
    layouts = counts_df.take(MAX_LAYOUTS + 1)
    if not layouts:
        raise FileNotFoundError(f"No input found at {', '.join(paths)}")
    if len(layouts) > MAX_LAYOUTS:
        raise ValueError(
            f"Over {MAX_LAYOUTS:,} different headers in {', '.join(paths)}"
        )
    for header, file, _ in layouts:
        if missing := [name for name in columns if name not in header]:
            raise ValueError(f"{file} lacks required columns: {', '.join(missing)}")
    return layouts


def _build_column_mapping(
    headers: DataFrame, columns: Mapping[str, str], num_files: int
) -> DataFrame:
    """Map each ``file`` to the 1-based positions (``places``) of the requested columns.

    A mapping small enough to broadcast is collected eagerly, so later actions on the loaded
    DataFrame do not rescan the files for their headers.
    """
    positions = F.array(*[F.array_position("header", name) for name in columns])
    mapping_df = headers.select("file", positions.cast("array<int>").alias("places"))
    if num_files > _MAX_BROADCAST_FILES:
        return mapping_df
    local_df = create_local_dataframe(
        headers.sparkSession, mapping_df.collect(), "file string, places array<int>"
    )
    return F.broadcast(local_df)

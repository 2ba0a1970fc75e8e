"""Parsers for annual county profiles, zipped or unpacked, whose column codes vary by year."""

import csv
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthline.functions.numbers import parse_number
from hearthline.functions.text import last_piece
from hearthline.io.tables import read_table
from hearthline.operators.layout import (
    repartition_small_input,
    with_columns_evaluated_once,
)

# Profile file name pattern, and each measure's known column codes in order of preference.
PROFILE_NAME = r"ACSSPP1Y([0-9]{4})\.S0201-Data\.csv(?![\s\S])"
MEASURE_CODES = {
    "population_column": ("S0201_006E", "S0201_0006E"),
    "bachelors_column": ("S0201_099E", "S0201_0099E"),
    "income_column": ("S0201_214E", "S0201_0214E"),
}
ID_CODES = ("GEO_ID", "NAME")
LABEL_ROW_ID = "Geography"

_LINE_COLUMNS = (
    "geo_id",
    "geo_name",
    "population_text",
    "bachelors_text",
    "income_text",
)
_MEMBER_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "member_name": pa.string(),
        "status": pa.string(),
        "year": pa.int32(),
        **dict.fromkeys(MEASURE_CODES, pa.string()),
        "data_rows": pa.int64(),
        "lines": pa.list_(pa.struct(dict.fromkeys(_LINE_COLUMNS, pa.string()))),
    }
)
_LINES_PER_BATCH = 50_000
_MAX_HELD_BYTES = 32 << 20
_MAX_CELL_LENGTH = 2**31 - 1
# Exceptions the standard library raises for truncated, corrupt or encrypted content.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    csv.Error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def extract_archive_members(archives: DataFrame, with_lines: bool = True) -> DataFrame:
    """Extract the ``status``, year, column codes and ``lines`` of every archive member.

    Spark has no ZIP reader, so this step runs in Python, one archive at a time. It returns only
    the five required fields of each line; casting and filtering happen in the JVM. Large members
    are split across several rows. With ``with_lines=False``, each member yields exactly one row.
    """

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members, buffered_lines = [], 0
        for batch in batches:
            for archive_id, content in zip(
                batch["archive_id"], batch["zip_bytes"], strict=True
            ):
                for member in _read_archive(content.as_py(), with_lines):
                    members.append({"archive_id": archive_id.as_py(), **member})
                    buffered_lines += 1 + len(member.get("lines", ()))
                    if buffered_lines >= _LINES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(members, _MEMBER_SCHEMA)
                        members, buffered_lines = [], 0
        if members:
            yield pa.RecordBatch.from_pylist(members, _MEMBER_SCHEMA)

    contents = repartition_small_input(
        archives.select("archive_id", "zip_bytes"), "archive_id"
    )
    return contents.mapInArrow(extract_partition, from_arrow_schema(_MEMBER_SCHEMA))


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse archives into one typed row per county line.

    An unreadable archive or a profile missing a required column yields one row with a ``reason``,
    so a single pass serves both :func:`filter_valid_counties` and :func:`filter_rejected_members`.
    """
    members = extract_archive_members(archives).where("status != 'ignored'")
    lines = members.select(
        "archive_id",
        "member_name",
        "year",
        F.inline_outer("lines"),
        F.nullif("status", F.lit("ok")).alias("reason"),
    )
    return _cast_county_columns(lines)


def filter_valid_counties(parsed: DataFrame) -> DataFrame:
    """Return the valid county rows from the output of :func:`parse_archives`."""
    return parsed.where("reason IS NULL").drop("reason")


def filter_rejected_members(parsed: DataFrame) -> DataFrame:
    """Return the rejected archives and members with their rejection reasons."""
    return parsed.where("reason IS NOT NULL").select(
        "archive_id", "member_name", "reason"
    )


def parse_unpacked_counties(lines: DataFrame) -> DataFrame:
    """Parse already unpacked lines into typed rows, keeping only those from profile files."""
    year = F.nullif(F.regexp_extract("file_name", PROFILE_NAME, 1), F.lit("")).cast(
        "int"
    )
    profile_lines = with_columns_evaluated_once(lines, year=year).where(
        "year IS NOT NULL"
    )
    return _cast_county_columns(profile_lines.select("year", *_LINE_COLUMNS))


def read_unpacked_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``county_rows`` table and parse it with :func:`parse_unpacked_counties`."""
    return parse_unpacked_counties(
        repartition_small_input(read_table(spark, data_dir, "county_rows"))
    )


def with_state_name(counties: DataFrame) -> DataFrame:
    """Add ``state_name``, extracted from the end of each ``County, State`` name."""
    return with_columns_evaluated_once(
        counties, state_name=last_piece(F.col("geo_name"))
    )


def drop_label_rows(lines: DataFrame) -> DataFrame:
    """Drop the label rows that describe the column codes. Rows with a null ``geo_id`` are kept."""
    return lines.where(~F.col("geo_id").eqNullSafe(LABEL_ROW_ID))


def _cast_county_columns(lines: DataFrame) -> DataFrame:
    counties = with_columns_evaluated_once(
        drop_label_rows(lines),
        population=parse_number(F.col("population_text")),
        bachelors_pct=parse_number(F.col("bachelors_text")),
        median_income=parse_number(F.col("income_text")),
    )
    id_columns = {
        name: F.nullif(F.col(name), F.lit("")) for name in ("geo_id", "geo_name")
    }
    return counties.withColumns(id_columns).drop(
        "population_text", "bachelors_text", "income_text"
    )


def _read_archive(content: bytes, with_lines: bool) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except _DAMAGE:
        yield {"status": "unreadable"}
        return
    for entry in archive.infolist():
        if not entry.is_dir():
            for chunk in _read_member(archive, entry, with_lines):
                yield {"member_name": entry.filename, **chunk}


def _read_member(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, with_lines: bool
) -> Iterable[dict]:
    """Read a member in chunks. An ignored or corrupt member yields only a status record."""
    name_match = re.search(PROFILE_NAME, entry.filename)
    if not name_match:
        return [{"status": "ignored"}]
    read_chunks = partial(_read_profile, archive, entry, int(name_match[1]))
    # A member too large to buffer is validated in a full first pass, then streamed in chunks.
    should_stream = with_lines and entry.file_size > _MAX_HELD_BYTES
    try:
        chunks = list(read_chunks(with_lines and not should_stream))
    except _DAMAGE:
        return [{"status": "unreadable"}]
    return read_chunks(with_lines) if should_stream else chunks


def _read_profile(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, year: int, with_lines: bool
) -> Iterator[dict]:
    csv.field_size_limit(_MAX_CELL_LENGTH)
    # Replace invalid UTF-8 bytes so that one bad character does not fail the whole member.
    with io.TextIOWrapper(
        archive.open(entry), "utf-8-sig", errors="replace", newline=""
    ) as stream:
        records = filter(None, csv.reader(stream))
        header = next(records, [])
        resolved_codes = {
            measure: next((code for code in codes if code in header), None)
            for measure, codes in MEASURE_CODES.items()
        }
        required_codes = [*ID_CODES, *resolved_codes.values()]
        is_valid = set(required_codes) <= set(header)
        metadata = {
            "status": "ok" if is_valid else "missing_column",
            "year": year,
            **resolved_codes,
        }
        if not (is_valid and with_lines):
            yield metadata | {"data_rows": sum(1 for _ in records)}
            return
        get_fields = itemgetter(*map(header.index, required_codes))
        padding = [None] * len(header)
        projected = (
            get_fields(row if len(row) >= len(header) else row + padding)
            for row in records
        )
        while lines := list(islice(projected, _LINES_PER_BATCH)):
            yield metadata | {"data_rows": len(lines), "lines": lines}

"""Tests for the jobs that read ZIP archives. All corrupt archives are synthetic."""

import csv
import io
import re
import zipfile

import pandas as pd
import pytest

from hearthline.plans import annual, audits, divisions, ingest
from hearthline.plans.common_sql import number, extract_state, weighted_mean
from hearthline.plans.divisions_sql import ENRICHED_PANEL_FROM_DEMOGRAPHICS
from hearthline.sources import counties
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    read_input,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

TYPED_LINES = f"""
SELECT archive_id, member_name, year, nullif(geo_id, '') AS geo_id, nullif(name, '') AS geo_name,
       {number("people")} AS population, {number("degrees")} AS bachelors_pct,
       {number("income")} AS median_income
FROM lines WHERE lines.geo_id IS DISTINCT FROM 'Geography'
"""

DEMOGRAPHICS = f"""
SELECT division, year, sum(population) AS total_population,
       {weighted_mean("median_income", "population")} AS median_income,
       {weighted_mean("bachelors_pct", "population")} AS bachelors_pct
FROM ({TYPED_LINES}) JOIN state_divisions ON state_name = {extract_state("geo_name")} GROUP BY ALL
"""


@pytest.fixture(scope="module")
def lines(data_dir) -> pd.DataFrame:
    """Return the profile records from all archives, extracted sequentially."""
    rows = []
    for archive in read_input(data_dir, "county_archives").to_pylist():
        if not zipfile.is_zipfile(buffer := io.BytesIO(archive["zip_bytes"])):
            continue
        zip_file = zipfile.ZipFile(buffer)
        for name in zip_file.namelist():
            if not (
                name_match := re.fullmatch(r".*ACSSPP1Y(\d{4})\.S0201-Data\.csv", name)
            ):
                continue
            text = zip_file.read(name).decode("utf-8-sig")
            reader = csv.DictReader(io.StringIO(text, newline=""))
            required_columns = ["GEO_ID", "NAME"] + [
                (
                    f"S0201_{code}"
                    if f"S0201_{code}" in reader.fieldnames
                    else f"S0201_0{code}"
                )
                for code in ("006E", "099E", "214E")
            ]
            if set(required_columns) <= set(reader.fieldnames):
                source_metadata = (archive["archive_id"], name, int(name_match[1]))
                rows += [
                    (*source_metadata, *map(record.get, required_columns))
                    for record in reader
                ]
    columns = "archive_id member_name year geo_id name people degrees income".split()
    return pd.DataFrame(rows, columns=columns)


def test_county_archive_rows(spark, data_dir, lines):
    expected = run_sql(data_dir, TYPED_LINES, lines=lines)
    assert_same_rows(ingest.county_archive_rows(spark, data_dir), expected)


def test_demographics_by_division(spark, data_dir, lines):
    expected = run_sql(data_dir, DEMOGRAPHICS, lines=lines)
    assert_same_rows(annual.demographics_by_division(spark, data_dir), expected)


def test_enriched_panel_is_written_in_order(spark, data_dir, lines, tmp_path):
    demographics = run_sql(data_dir, DEMOGRAPHICS, lines=lines)
    expected = run_sql(
        data_dir, ENRICHED_PANEL_FROM_DEMOGRAPHICS, demographics=demographics
    )
    assert_same_rows(divisions.enriched_panel(spark, data_dir, tmp_path), expected)
    for name in ("base_panel", "enriched_panel"):
        keys = [
            (row["division"], row["date"]) for row in read_csv_rows(tmp_path / name)
        ]
        assert keys and keys == sorted(keys)


def make_zip_archive(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def profile_filename(year: int) -> str:
    return f"ACSSPP1Y{year}.S0201-Data.csv"


def corrupt_last_member(archive: bytes) -> bytes:
    """Zero the last member's CRC in the central directory.

    A reader only detects the mismatch when it reaches the end of that member.
    """
    crc_offset = archive.rindex(b"PK\x01\x02") + 16
    return archive[:crc_offset] + bytes(4) + archive[crc_offset + 4 :]


@pytest.fixture
def odd_archives(tmp_path) -> str:
    mixed_header_csv = (
        "\ufeffNAME,S0201_0006E,GEO_ID,S0201_006E,S0201_0214E,S0201_099E\r\n"
        "Area,,Geography,Residents,Income,Degrees\r\n"
        '"Two\nLines, Ohio",1,a,100,10,30\r\n\r\n'
        '"B, Ohio",1,b,300,20\r\n'
        '"C, Ohio",1,,600,(X),\r\n'
        '"D, Ohio",999,d,,99,99\r\n'
    )
    members = {
        "folder/": "",
        f"folder/{profile_filename(2016)}": mixed_header_csv,
        profile_filename(2017): "GEO_ID,NAME,S0201_006E\na,b,1\n",
        f"{profile_filename(2018)}.bak": mixed_header_csv,
        profile_filename(2019): mixed_header_csv,
    }
    archive = corrupt_last_member(make_zip_archive(members))
    return write_inputs(
        tmp_path,
        county_archives=[(1, archive), (2, archive[:80]), (3, make_zip_archive({}))],
    )


def test_audit_reports_load_status_per_member(spark, odd_archives):
    null_fields = (None,) * 5
    assert collect_sorted_rows(audits.archive_layout_audit(spark, odd_archives)) == [
        (
            1,
            profile_filename(2017),
            "missing_column",
            2017,
            "S0201_006E",
            None,
            None,
            1,
        ),
        (1, f"{profile_filename(2018)}.bak", "ignored", *null_fields),
        (1, profile_filename(2019), "unreadable", *null_fields),
        (
            1,
            f"folder/{profile_filename(2016)}",
            "ok",
            2016,
            "S0201_006E",
            "S0201_099E",
            "S0201_0214E",
            5,
        ),
        (2, None, "unreadable", *null_fields),
    ]


def test_means_are_weighted_independently_and_rejects_are_reported(
    spark, odd_archives, tmp_path
):
    result_df = annual.demographics_by_division(spark, odd_archives, tmp_path)
    assert collect_sorted_rows(result_df) == [
        ("East North Central", 2016, 1000.0, 17.5, 30.0)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejects/county_archives")
    ) == [
        (1, profile_filename(2017), "missing_column"),
        (1, profile_filename(2019), "unreadable"),
        (2, None, "unreadable"),
    ]


def test_invalid_utf8_byte_decodes_to_replacement_character(spark, tmp_path):
    text = (
        "GEO_ID,NAME,S0201_006E,S0201_099E,S0201_214E\na,Doña Ana,7,1,1\nb,Luna,8,1,1\n"
    )
    archive = make_zip_archive({profile_filename(2012): text.encode("latin-1")})
    data_dir = write_inputs(tmp_path, county_archives=[(1, archive)])
    audit_df = audits.archive_layout_audit(spark, data_dir)
    counties_df = ingest.county_archive_rows(spark, data_dir)
    assert collect_sorted_rows(audit_df, "status", "year", "data_rows") == [
        ("ok", 2012, 2)
    ]
    assert collect_sorted_rows(counties_df, "geo_name", "population") == [
        ("Do\ufffda Ana", 7),
        ("Luna", 8),
    ]


def test_large_members_are_streamed_and_yield_no_rows_on_crc_mismatch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(counties, "_MAX_HELD_BYTES", 100)
    monkeypatch.setattr(counties, "_LINES_PER_BATCH", 300)
    text = "GEO_ID,NAME,S0201_006E,S0201_099E,S0201_214E\n"
    text += "".join(f"id,name,{n},1,1\n" for n in range(5000))
    archive = corrupt_last_member(
        make_zip_archive({profile_filename(2010): text, profile_filename(2011): text})
    )
    counties_df = ingest.county_archive_rows(
        spark, write_inputs(tmp_path, county_archives=[(1, archive)])
    )
    assert collect_sorted_rows(counties_df, "year", "population") == [
        (2010, n) for n in range(5000)
    ]

"""Tests for column expressions on text and numeric edge cases."""

import csv
import datetime as dt
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthline.functions import csv_text, months, numbers, text
from hearthline.io.tables import create_local_dataframe


def apply_column_function(spark, column_fn, values, dtype="string") -> list:
    df = create_local_dataframe(spark, enumerate(values), f"at int, value {dtype}")
    return [
        result
        for _, result in sorted(df.select("at", column_fn(F.col("value"))).collect())
    ]


def assert_maps(spark, column_fn, cases: dict, dtype="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, column_fn, cases, dtype))) == cases
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number_accepts_only_plain_literals(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    literals = {
        " 12 ": 12,
        "\t-1.5\r\n": -1.5,
        "\u00a07": 7,
        "1.2e+03": 1200,
        "+.5": 0.5,
        "3.": 3,
    }
    invalid = [
        "1,234",
        "250,000+",
        "(X)",
        "-",
        "NaN",
        "Infinity",
        "12d",
        "12f",
        "0x10",
        "1e",
        ".",
    ]
    cases = literals | dict.fromkeys([*invalid, "1 2", "1\n2", "١٢", "", None])
    assert_maps(spark, numbers.parse_number, cases)


def test_zero_pad_does_not_truncate_or_trim(spark):
    cases = {"6": "06", "72": "72", "123": "123", " 6": " 6", "": "00", None: None}
    assert_maps(spark, lambda code: text.zero_pad(code, 2), cases)


def test_label_extraction_trims_ascii_and_unicode_whitespace(spark):
    assert_maps(
        spark,
        text.first_line,
        {" Pacific\t\r\n(raw)": "Pacific", "\nUSA": "", None: None},
    )
    assert_maps(
        spark, text.last_piece, {"A, B,\tOhio\u2003": "Ohio", "Ohio": "Ohio", "A,": ""}
    )


def test_normalize_label_is_case_sensitive(spark):
    cases = {"All USA (adjusted)": "USA", "usa": "usa", None: None}
    assert_maps(spark, lambda label: text.normalize_label(label, "USA"), cases)


def test_normalise_header_matches_normalise_name(spark):
    cases = {
        " Size Rank\t": "size_rank",
        "REGIONID": "regionid",
        "2020-01-31": "2020-01-31",
    }
    assert_maps(spark, text.normalise_header, cases)
    assert {name: text.normalise_name(name) for name in cases} == cases


def test_parse_month_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-1",
        "2024",
        "2024-02-01 00:00",
        "2024-02-01\n",
        "note",
        None,
    ]
    cases = {"2024-02-29": dt.date(2024, 2, 1)} | dict.fromkeys(invalid)
    assert_maps(spark, months.parse_month, cases)


def test_month_arithmetic_uses_calendar_months(spark):
    cases = {dt.date(2020, 2, 1): 1, dt.date(2019, 12, 31): -1, dt.date(2021, 1, 1): 12}
    assert_maps(
        spark,
        lambda date_col: months.months_since(dt.date(2020, 1, 31), date_col),
        cases,
        "date",
    )
    assert months.add_months(dt.date(2020, 1, 31), -13) == dt.date(2018, 12, 1)


CELLS = st.text(alphabet='ab ,"\r\né\\', max_size=6)
GRIDS = st.lists(st.lists(CELLS, max_size=4), max_size=5)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(GRIDS, st.booleans(), st.booleans()), min_size=20, max_size=40)
)
def test_csv_write_and_parse_round_trip(spark, files):
    csv_contents = []
    for rows, with_bom, quote_all in files:
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        csv.writer(buffer, quoting=quoting).writerows(rows)
        csv_contents.append(text.BYTE_ORDER_MARK * with_bom + buffer.getvalue())

    def parse_fields(record):
        return F.transform(csv_text.split_fields(record), csv_text.unquote)

    actual = apply_column_function(
        spark,
        lambda content: F.transform(csv_text.split_records(content), parse_fields),
        csv_contents,
    )
    assert actual == [[row or [""] for row in rows] for rows, _, _ in files]


def test_long_records_are_split_without_truncation(spark):
    record = ",".join(['"' + 'x""\n' * 50_000 + '"'] + ["1"] * 100_000)
    [fields] = apply_column_function(
        spark,
        lambda content: csv_text.split_fields(csv_text.extract_first_record(content)),
        [record],
    )
    assert len(fields) == 100_001 and ",".join(fields) == record

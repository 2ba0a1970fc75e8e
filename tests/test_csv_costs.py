"""Check that CSV headers are scanned once, however many actions run on the loaded DataFrame."""

from pathlib import Path

from hearthline.io import csv_tables
from tests.row_counter import RowCounter
from tests.support import collect_sorted_rows

CSV_SCHEMA = {"name": "string", "value": "double"}
CSV_FILES = {
    "plain.csv": "name,value\na,1\na,1\n,2\n",
    "other way, 100%.csv": "\nvalue,further,name\nNA,x,b\n3\n",
    "only_a_header.csv": "value,name\n",
    "empty.csv": "",
}
EXPECTED_ROWS = [(None, 2.0), (None, 3.0), ("a", 1.0), ("a", 1.0), ("b", None)]


def write_mixed_csv_files(target_dir: Path) -> str:
    for name, text in CSV_FILES.items():
        (target_dir / name).write_text(text)
    return str(target_dir)


def test_each_file_header_is_scanned_once(spark, tmp_path, monkeypatch):
    header_counter = RowCounter(spark)
    original_headers = csv_tables._headers
    monkeypatch.setattr(
        csv_tables,
        "_headers",
        lambda *args: header_counter.watch(original_headers(*args)),
    )
    loaded_df = csv_tables.read_csv(
        spark, write_mixed_csv_files(tmp_path), CSV_SCHEMA, line_breaks=False
    )
    assert collect_sorted_rows(loaded_df) == EXPECTED_ROWS
    assert loaded_df.count() == len(EXPECTED_ROWS)
    assert header_counter.rows == sum(map(bool, CSV_FILES.values()))


def test_headers_are_not_collected_above_broadcast_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_tables, "_MAX_BROADCAST_FILES", 1)
    loaded_df = csv_tables.read_csv(
        spark, write_mixed_csv_files(tmp_path), CSV_SCHEMA, line_breaks=False
    )
    assert collect_sorted_rows(loaded_df) == EXPECTED_ROWS
    assert (
        "LocalRelation"
        not in loaded_df._jdf.queryExecution().optimizedPlan().toString()
    )

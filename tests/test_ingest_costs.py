"""Check that the ingest stream reads a backlog once and validates each update once."""

import datetime as dt

import pytest

from hearthline.streaming import feed, feed_sql
from tests.interruptions import add_file
from tests.row_counter import RowCounter
from tests.support import assert_same_rows, run_sql, write_inputs

NOON = dt.datetime(2024, 3, 1, 12)
JANUARY = dt.date(2024, 1, 31)
REGIONS = [(1, 1, "name", "msa", "CA"), (2, 2, "name", "msa", None)]
UPDATES = [
    (1, 1, JANUARY, 5.0, NOON, NOON),
    (1, 1, JANUARY, 5.0, NOON, NOON),
    (2, 2, JANUARY, float("nan"), NOON, NOON),
    (3, None, JANUARY, 5.0, NOON, NOON),
    (4, 1, None, None, NOON, NOON),
    (5, 9, JANUARY, 5.0, NOON, NOON),
]


def test_backlog_is_read_and_validated_once(spark, tmp_path, monkeypatch):
    data_dir = write_inputs(tmp_path, home_values=REGIONS, value_updates=UPDATES)
    read_counter = RowCounter(spark)
    status_counter = RowCounter(spark)
    original_stream_table = feed.stream_table
    original_with_status = feed.with_status
    monkeypatch.setattr(
        feed,
        "stream_table",
        lambda *args: read_counter.watch(original_stream_table(*args)),
    )
    monkeypatch.setattr(
        feed,
        "with_status",
        lambda *args: status_counter.watch(original_with_status(*args)),
    )
    result_df = feed.stream_update_ingest(spark, data_dir)
    assert_same_rows(result_df, run_sql(data_dir, feed_sql.STREAM_UPDATE_INGEST))
    assert (read_counter.rows, status_counter.rows) == (len(UPDATES), len(UPDATES) - 1)


def test_empty_and_duplicate_batches_add_no_rows(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "data", home_values=REGIONS)
    for name, rows in {"empty": [], "first": UPDATES, "again": UPDATES}.items():
        add_file(data_dir, "value_updates", name, rows)
        result_df = feed.stream_update_ingest(spark, data_dir, tmp_path / "out")
        assert_same_rows(result_df, run_sql(data_dir, feed_sql.STREAM_UPDATE_INGEST))


def test_null_published_at_fails_batch(spark, tmp_path):
    updates = [*UPDATES, (6, 1, JANUARY, 5.0, None, NOON)]
    data_dir = write_inputs(
        tmp_path / "data", home_values=REGIONS, value_updates=updates
    )
    with pytest.raises(Exception, match="without published_at"):
        feed.stream_update_ingest(spark, data_dir, tmp_path / "out")
    assert not list((tmp_path / "out").rglob("*.parquet"))

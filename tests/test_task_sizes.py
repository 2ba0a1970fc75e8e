"""Test that larger inputs increase task count rather than task size, without changing results."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthline.operators import layout
from hearthline.plans import exploration, forecasting, revisions
from hearthline.sources.panels import read_market_panel
from tests.support import assert_same_rows, month, read_input, write_inputs


@pytest.fixture(scope="module")
def panel_dir(tmp_path_factory) -> str:
    """Write a panel of 200 markets with 20 months of random measures and return its directory."""
    rng = np.random.default_rng(3)
    rows = [
        (n, n % 200, "A", month(2015, 1 + n // 200), *rng.random(9))
        for n in range(4000)
    ]
    return write_inputs(tmp_path_factory.mktemp("panel"), market_panel=rows)


def test_bootstrap_trend_bands_task_size_is_bounded(spark, panel_dir, monkeypatch):
    expected = exploration.bootstrap_trend_bands(
        spark, panel_dir, resamples=50
    ).toArrow()
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", 400)
    df = exploration.explored_rows(read_market_panel(spark, panel_dir))
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 800
    assert_same_rows(
        exploration.bootstrap_trend_bands(spark, panel_dir, resamples=50), expected
    )


@pytest.mark.parametrize("hot_rows", [0, 1500])
def test_version_numbering_task_size_is_bounded(spark, tmp_path, monkeypatch, hot_rows):
    regions = [n % 500 for n in range(2000)] + [-1] * hot_rows
    times = [
        dt.datetime(2024, 3, 1) + dt.timedelta(minutes=n) for n in range(len(regions))
    ]
    updates = [
        (n, region, month(2024), 1.0, times[n], times[n])
        for n, region in enumerate(regions)
    ]
    data_dir = write_inputs(tmp_path, value_updates=updates)
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", 150)
    history_df = revisions.value_vintages(spark, data_dir)
    file_row_counts = history_df.groupBy("_metadata.file_name").count().collect()
    assert max(row["count"] for row in file_row_counts) < 300
    versions = [row.version for row in history_df.orderBy("update_id").collect()]
    assert versions == [1 + n // 500 for n in range(2000)] + list(
        range(1, hot_rows + 1)
    )


def test_outlook_task_size_is_bounded(spark, panel_dir, monkeypatch):
    expected = forecasting.future_value_outlook(spark, panel_dir)
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", 400)
    outlook_df = forecasting.future_value_outlook(spark, panel_dir)
    assert len(outlook_df.inputFiles()) == 10 and outlook_df.count() == 400
    assert_same_rows(outlook_df, expected)


def test_outlook_task_size_is_bounded_with_skewed_market(
    spark, panel_dir, tmp_path, monkeypatch
):
    expected = forecasting.future_value_outlook(spark, panel_dir)
    rows = [
        tuple(row.values()) for row in read_input(panel_dir, "market_panel").to_pylist()
    ]
    duplicate_rows = [
        (4000 + n, 7, "A", month(2016, 8), *[9.0] * 9) for n in range(2000)
    ]
    data_dir = write_inputs(tmp_path, market_panel=duplicate_rows + rows)
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", 600)
    outlook_df = forecasting.future_value_outlook(spark, data_dir)
    assert len(outlook_df.inputFiles()) == 10
    assert_same_rows(outlook_df, expected)

"""Check that the forecast stream reads its stored inputs and revisions once per batch."""

import datetime as dt
import shutil

from hearthline.io.tables import create_local_dataframe
from hearthline.models import forecast
from hearthline.streaming import forecasts
from tests.interruptions import add_file
from tests.support import assert_same_rows, month, collect_sorted_rows

INPUTS_SCHEMA = "regionid bigint, date date, zhvi double, zhvi_year_ago double"
VALUES_SCHEMA = "regionid bigint, date date, zhvi double"


def test_revisions_update_current_and_year_ago_values_in_one_scan(spark):
    stored_rows = [
        (region, month(year), 1.0, 2.0)
        for region in (None, 1)
        for year in range(2020, 2025)
    ]
    revisions = [
        (1, month(2021), 5.0),
        (1, month(2022), None),
        (None, month(2020), 7.0),
    ]
    revised_df = forecasts._apply_revisions(
        create_local_dataframe(spark, [*stored_rows, stored_rows[-1]], INPUTS_SCHEMA),
        create_local_dataframe(spark, revisions, VALUES_SCHEMA),
    )
    assert collect_sorted_rows(revised_df) == [
        *stored_rows[:6],
        (1, month(2021), 5.0, 2.0),
        (1, month(2022), None, 5.0),
        (1, month(2023), 1.0, None),
        *[stored_rows[-1]] * 2,
    ]
    assert revised_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2


def test_empty_first_batch_forecasts_every_metro_once(
    spark, small_dir, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    (tmp_path / "data").mkdir()
    source_tables = (
        "home_values",
        "price_index_sheet",
        "jobless_sheet",
        "region_annuals",
        "county_rows",
    )
    for name in (*source_tables, "state_divisions"):
        shutil.copy(f"{small_dir}/{name}.parquet", data_dir)
    add_file(data_dir, "value_updates", "empty", [])
    original_from_latest = forecast.from_latest
    calls = []
    monkeypatch.setattr(
        forecast,
        "from_latest",
        lambda *args: calls.append(args) or original_from_latest(*args),
    )

    initial_forecasts = forecasts.stream_metro_forecasts(
        spark, data_dir, output_dir
    ).toArrow()
    inputs_df = spark.read.parquet(f"{output_dir}/forecast_inputs")
    expected_df = original_from_latest(
        inputs_df, "regionid", forecasts._load_saved_models(spark, output_dir)
    )
    assert initial_forecasts.num_rows > 0
    assert_same_rows(
        initial_forecasts, expected_df.select(initial_forecasts.column_names)
    )
    assert len(calls) == 1

    metro = initial_forecasts.to_pylist()[0]
    noon = dt.datetime(2025, 1, 1, 12)
    noop_update = (1, metro["regionid"], metro["date"], metro["zhvi"])
    null_key_updates = [
        (2, None, metro["date"], 1.0),
        (3, metro["regionid"], None, 1.0),
    ]
    edge_case_updates = [
        (*update, noon, noon)
        for update in (noop_update, noop_update, *null_key_updates)
    ]
    add_file(data_dir, "value_updates", "odd", edge_case_updates)
    assert_same_rows(
        forecasts.stream_metro_forecasts(spark, data_dir, output_dir), initial_forecasts
    )

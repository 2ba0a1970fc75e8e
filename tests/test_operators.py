"""Test operators on small tables, including code paths that only very large groups trigger."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearthline.io.tables import create_local_dataframe
from hearthline.models.inspection import with_permuted_column
from hearthline.operators import layout, ranking, statistics, timeline
from hearthline.operators.reshape import MonthlySeries, find_month_columns
from hearthline.operators.rollup import Rollup
from hearthline.operators.versions import number_versions
from tests.support import assert_same_rows, month, collect_sorted_rows


def make_series(spark, values: dict[int, float | None]):
    rows = [
        (1, month(2020, month_number), value) for month_number, value in values.items()
    ]
    return create_local_dataframe(
        spark, [*rows, (2, month(2030), None)], "id int, date date, value double"
    )


def collect_column(df, column: str) -> list:
    return [value for _, _, value in collect_sorted_rows(df, "id", "date", column)]


def test_forward_fill_is_per_entity_and_idempotent(spark):
    df = make_series(spark, {1: None, 2: 0, 3: None, 40: None})
    filled_df = timeline.forward_fill(df, "id", ["value"])
    assert collect_column(filled_df, "value") == [None, 0, 0, 0, None]
    assert_same_rows(timeline.forward_fill(filled_df, "id", ["value"]), filled_df)


def test_forward_fill_limit_counts_months_from_last_observation(spark):
    df = make_series(spark, {1: 5, 13: None, 14: None})
    filled_df = timeline.forward_fill(df, "id", ["value"], max_months=12)
    assert collect_column(filled_df, "value") == [5, 5, None, None]


def test_row_lag_crosses_gaps_but_month_offset_does_not(spark):
    df = make_series(spark, {1: 10, 2: 20, 4: 40})
    df = df.withColumn("row_before", timeline.previous_value("value", "id"))
    df = timeline.with_month_offsets(df, "id", before=("value", -1), ahead=("value", 2))
    assert collect_column(df, "row_before") == [None, 10, 20, None]
    assert collect_column(df, "before") == [None, 10, None, None]
    assert collect_column(df, "ahead") == [None, 40, None, None]


def test_melt_offset_is_null_for_missing_month_column(spark):
    wide_df = create_local_dataframe(
        spark, [(1, 3, 4)], "`2020-01-31` int, `2020-03-31` int, `2020-04-30` int"
    )
    assert collect_sorted_rows(
        MonthlySeries.from_wide(wide_df).melt("value", {"before": -1})
    ) == [
        (month(2020, 1), 1.0, None),
        (month(2020, 3), 3.0, None),
        (month(2020, 4), 4.0, 3.0),
    ]
    assert MonthlySeries.from_wide(wide_df, [month(1999)]).melt("value").count() == 0


def test_rejects_duplicate_month_columns():
    with pytest.raises(ValueError, match="same month"):
        find_month_columns(["m_2020_01_01", "2020-01-31"])


def test_two_stage_rollup_matches_single_stage_when_weights_sum_to_zero(spark):
    rows = [("x", "a", 2, 5), ("x", "a", 4, -5), ("x", "b", 3, 10), ("y", "c", None, 7)]
    df = create_local_dataframe(
        spark, rows, "top string, part string, rate double, units double"
    )
    rollup = Rollup([], {"rate": "units"})
    two_stage_df = rollup.finish(rollup.partial(df, ["top", "part"]), ["top"])
    assert (
        collect_sorted_rows(two_stage_df)
        == collect_sorted_rows(rollup.apply(df, ["top"]))
        == [("x", 2.0)]
    )


@pytest.mark.parametrize("count", [4, 1500])
def test_top_per_group_is_independent_of_partitioning(spark, count):
    df = spark.range(3000).selectExpr(
        "id", "least(id % 7, 2) AS key", "hash(id) % 50 AS score"
    )
    ordered = df.toPandas().sort_values(["score", "id"], ascending=[False, True])
    ranked = ordered.assign(rank=ordered.groupby("key").cumcount() + 1)
    for partitioned_df in (df.coalesce(1), df.repartition(37, "id")):
        top_df = ranking.top_per_group(
            partitioned_df, ["key"], [F.desc("score"), "id"], count
        )
        assert_same_rows(top_df, ranked[ranked["rank"] <= count])


def test_top_and_bottom_n_overlap_when_n_exceeds_row_count(spark):
    df = create_local_dataframe(spark, [(None,), (3,)], "value int")
    assert collect_sorted_rows(ranking.top_and_bottom_n(df, ["value"], 12)) == [
        ("head", 1, 3),
        ("head", 2, None),
        ("tail", 1, 3),
        ("tail", 2, None),
    ]


@pytest.mark.parametrize(
    "hot_rows", [1, 100, 10_000], ids=["many_hot", "one_hot", "none_hot"]
)
def test_version_history_is_independent_of_hot_key_splitting(
    spark, tmp_path, monkeypatch, hot_rows
):
    monkeypatch.setattr(layout, "MIN_HOT_ROWS", hot_rows)
    monkeypatch.setattr(layout, "MAX_HOT_ROWS", hot_rows)
    start = dt.datetime(2018, 11, 3, 23, 59, 59)
    hot_events = [(0, start + dt.timedelta(microseconds=n * n)) for n in range(3000)]
    other_events = [
        (key, start + dt.timedelta(days=n))
        for key in range(1, 900)
        for n in range(key % 4)
    ]
    events = [
        (*event, n)
        for n, event in enumerate(hot_events + other_events + hot_events[::7])
    ]
    df = create_local_dataframe(spark, events, "key int, time timestamp_ntz, id int")
    deduplicated = (
        pd.DataFrame(events, columns=df.columns).groupby(["key", "time"]).max()
    )
    history = deduplicated.reset_index().groupby("key")["time"]
    expected = deduplicated.reset_index().assign(
        version=history.cumcount() + 1, valid_to=history.shift(-1)
    )
    assert_same_rows(number_versions(df, ["key"], "time", "id", tmp_path), expected)
    work_tables = {table.name for table in tmp_path.glob("work/*")}
    assert work_tables == (set() if hot_rows == 10_000 else {"hot_keys", "time_cuts"})


def test_fit_lines_handles_degenerate_groups(spark):
    groups = {
        "empty": [(None, 1), (2, None)],
        "flat": [(n, 0.1) for n in range(30)],
        "line": [(0, 1), (1, 3), (2, 5), (9, None)],
        "single": [(1, 1)],
        "upright": [(0.1, n) for n in range(30)],
    }
    rows = [(name, x, y) for name, points in groups.items() for x, y in points]
    points_df = create_local_dataframe(
        spark, rows, "name string, x double, y double"
    ).repartition(7)
    fits_df = statistics.fit_lines(points_df, ["name"], "x", "y")
    assert collect_sorted_rows(
        fits_df, "name", "points", "slope", "intercept", "r2"
    ) == [
        ("empty", 0, None, None, None),
        ("flat", 30, 0.0, pytest.approx(0.1), None),
        ("line", 3, pytest.approx(2), pytest.approx(1), pytest.approx(1)),
        ("single", 1, None, None, None),
        ("upright", 30, None, None, None),
    ]


def test_weighted_median_matches_numpy_inverted_cdf(spark):
    rng = random.Random(3)
    groups = {
        "close": [(50_000 + rng.random(), rng.randint(1, 9)) for _ in range(500)],
        "heavy": [(1.0, 1), (2.0, 1000), (3.0, 1)],
        "signed": [(rng.uniform(-900, 300), rng.randint(1, 9)) for _ in range(500)],
        "tie": [(0.0, 5), (7.0, 5)],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    df = create_local_dataframe(
        spark, rows, "name string, income double, people double"
    )
    medians_df = statistics.weighted_median(df, ["name"], "income", "people")
    for name, median in collect_sorted_rows(medians_df, "name", "median"):
        values, weights = zip(*groups.pop(name))
        assert median == np.quantile(
            values, 0.5, weights=weights, method="inverted_cdf"
        )
    assert not groups


def test_permuted_column_is_a_random_permutation(spark):
    permuted = with_permuted_column(
        spark.range(2000), ["id"], "id", row_count=2000, seed=1
    ).toPandas()
    assert sorted(permuted["donor"]) == list(range(2000))
    assert abs(permuted["id"].corr(permuted["donor"])) < 0.1

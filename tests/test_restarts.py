"""Test that incremental jobs and the full rebuild stay consistent after failures and late files.

Failures are injected by making a write corrupt its target and then raise, simulating a crash.
"""

import datetime as dt
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from hearthline.io.paths import get_commit_time
from hearthline.plans import annual, divisions, rebuild, revisions, revisions_sql
from hearthline.streaming import feed, feed_sql, responses, responses_sql
from hearthline.streaming.scoring import stream_model_scoring
from tests.brute_force import Design, with_calendar
from tests.interruptions import add_file, inject_write_failure, copy_without_last_files
from tests.support import assert_same_rows, read_input, collect_sorted_rows, run_sql

STREAM_CASES = [
    pytest.param(feed.stream_update_ingest, feed_sql.STREAM_UPDATE_INGEST, id="ingest"),
    pytest.param(feed.stream_latest_values, feed_sql.STREAM_LATEST_VALUES, id="latest"),
    pytest.param(
        feed.stream_division_means, feed_sql.STREAM_DIVISION_MEANS, id="means"
    ),
    pytest.param(
        feed.stream_release_lateness, feed_sql.STREAM_RELEASE_LATENESS, id="lateness"
    ),
    pytest.param(
        responses.stream_survey_rollup, responses_sql.STREAM_SURVEY_ROLLUP, id="rollup"
    ),
]
MERGE_CASES = [
    pytest.param(
        revisions.value_updates_upsert, revisions_sql.VALUE_UPDATES_UPSERT, id="upsert"
    ),
    pytest.param(
        revisions.incremental_division_refresh,
        revisions_sql.INCREMENTAL_DIVISION_REFRESH,
        id="refresh",
    ),
]


@pytest.mark.parametrize(("job", "sql"), STREAM_CASES)
def test_stream_resumes_after_write_failure_in_late_batch(
    spark, rough_dir, tmp_path, job, sql
):
    data_dir = copy_without_last_files(rough_dir, tmp_path / "data")
    output_dir = tmp_path / "out"
    job(spark, data_dir, output_dir, files_per_batch=1)
    shutil.copytree(rough_dir, data_dir, dirs_exist_ok=True)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        inject_write_failure(patch, writes_before=0)
        job(spark, data_dir, output_dir)
    assert_same_rows(job(spark, data_dir, output_dir), run_sql(rough_dir, sql))


@pytest.mark.parametrize("writes_before", [0, 2, 3])
@pytest.mark.parametrize(("job", "sql"), MERGE_CASES)
def test_merge_resumes_after_write_failure(
    spark, rough_dir, tmp_path, job, sql, writes_before
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        inject_write_failure(patch, writes_before)
        job(spark, rough_dir, tmp_path, batches=4)
    assert_same_rows(
        job(spark, rough_dir, tmp_path, batches=1), run_sql(rough_dir, sql)
    )


@pytest.mark.parametrize(("job", "sql"), MERGE_CASES)
def test_merge_includes_late_rows_regardless_of_timestamp(
    spark, rough_dir, tmp_path, job, sql
):
    data_dir = copy_without_last_files(rough_dir, tmp_path / "data")
    output_dir = tmp_path / "out"
    job(spark, data_dir, output_dir, batches=2)
    max_received_at = pc.max(
        read_input(data_dir, "value_updates")["received_at"]
    ).as_py()
    metros = run_sql(
        data_dir, "FROM home_values WHERE regiontype = 'msa' AND statename = 'TX'"
    )
    boundary_row = (
        -1,
        metros["regionid"][0].as_py(),
        dt.date(2031, 1, 1),
        5.0,
        *[max_received_at] * 2,
    )
    shutil.copytree(rough_dir, data_dir, dirs_exist_ok=True)
    add_file(data_dir, "value_updates", "at_last_time", [boundary_row])
    assert_same_rows(
        job(spark, data_dir, output_dir, batches=2), run_sql(data_dir, sql)
    )


def test_refresh_rewrites_only_affected_month_partitions(spark, rough_dir, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    shutil.copytree(
        rough_dir, data_dir, ignore=shutil.ignore_patterns("value_updates.parquet")
    )
    (data_dir / "value_updates.parquet").mkdir()
    updates = read_input(rough_dir, "value_updates").sort_by("received_at")
    is_recent = pc.field("received_at") > updates["received_at"][-40]

    pq.write_table(
        updates.filter(~is_recent), data_dir / "value_updates.parquet" / "early.parquet"
    )
    revisions.incremental_division_refresh(spark, data_dir, output_dir, batches=2)
    initial_files = set((output_dir / "division_means").rglob("*.parquet"))
    pq.write_table(
        updates.filter(is_recent), data_dir / "value_updates.parquet" / "late.parquet"
    )
    result = revisions.incremental_division_refresh(
        spark, data_dir, output_dir, batches=1
    )

    assert_same_rows(
        result, run_sql(rough_dir, revisions_sql.INCREMENTAL_DIVISION_REFRESH)
    )
    new_files = set((output_dir / "division_means").rglob("*.parquet")) - initial_files
    periods = filter(None, updates.filter(is_recent)["period_end"].to_pylist())
    affected_partitions = {f"date={period.replace(day=1)}" for period in periods}
    assert set() < {file.parent.name for file in new_files} <= affected_partitions


def test_stream_reads_late_file_with_old_modification_time(spark, rough_dir, tmp_path):
    data_dir = copy_without_last_files(rough_dir, tmp_path / "data")
    output_dir = tmp_path / "out"
    feed.stream_latest_values(spark, data_dir, output_dir)
    shutil.copytree(rough_dir, data_dir, dirs_exist_ok=True)
    os.utime(f"{data_dir}/value_updates.parquet/part-2.parquet", (10**9, 10**9))
    expected = run_sql(rough_dir, feed_sql.STREAM_LATEST_VALUES)
    assert_same_rows(feed.stream_latest_values(spark, data_dir, output_dir), expected)


def test_streaming_rejects_match_batch_rejects(spark, delivered_dir, tmp_path):
    responses.stream_survey_rollup(spark, delivered_dir, tmp_path)
    annual.households_by_division(spark, delivered_dir, tmp_path)
    annual.vacancy_by_division(spark, delivered_dir, tmp_path)
    batch_df = spark.read.parquet(
        f"{tmp_path}/rejects/{{households,vacancy}}_responses"
    )
    streamed_df = spark.read.parquet(f"{tmp_path}/rejects/streamed_responses")
    assert (
        collect_sorted_rows(streamed_df, *batch_df.columns)
        == collect_sorted_rows(batch_df)
        != []
    )


def test_resumed_scoring_reuses_model_and_scores_each_row_once(
    spark, rough_dir, tmp_path
):
    data_dir = copy_without_last_files(rough_dir, tmp_path / "data")
    output_dir = tmp_path / "out"
    initial_rows = collect_sorted_rows(
        stream_model_scoring(spark, data_dir, output_dir)
    )
    trained_at = get_commit_time(spark, f"{output_dir}/ridge_model")
    shutil.copytree(rough_dir, data_dir, dirs_exist_ok=True)
    all_rows = collect_sorted_rows(stream_model_scoring(spark, data_dir, output_dir))
    assert set(initial_rows) < set(all_rows)
    assert len({row[0] for row in all_rows}) == len(all_rows)
    assert get_commit_time(spark, f"{output_dir}/ridge_model") == trained_at


def test_rebuild_reruns_only_incomplete_and_stale_stages(spark, small_dir, tmp_path):
    def get_stage_commit_times() -> dict[str, int]:
        return {
            stage.name: get_commit_time(spark, str(stage))
            for stage in tmp_path.iterdir()
        }

    initial_result = rebuild.full_rebuild(spark, small_dir, tmp_path).toPandas()
    panel = divisions.enrich_stored_panel(spark, tmp_path).toPandas()
    design = Design.of(with_calendar(panel))
    expected = design.holdout(0.0).rename(columns={"predicted_zhvi": "linear_zhvi"})
    expected["ridge_zhvi"] = design.holdout(1.0)["predicted_zhvi"]
    assert_same_rows(
        initial_result.iloc[:, :-1], expected[initial_result.columns[:-1]], 1e-7
    )
    y_train = design.rows["zhvi"][design.train]
    assert initial_result["forest_zhvi"].between(y_train.min(), y_train.max()).all()

    initial_times = get_stage_commit_times()
    assert_same_rows(
        rebuild.full_rebuild(spark, small_dir, tmp_path, resume=True), initial_result
    )
    assert get_stage_commit_times() == initial_times

    (tmp_path / "total_households" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="total_households"):
        divisions.enrich_stored_panel(spark, tmp_path)
    assert_same_rows(
        rebuild.full_rebuild(spark, small_dir, tmp_path, resume=True), initial_result
    )
    rerun_stages = {
        stage
        for stage, time in get_stage_commit_times().items()
        if time != initial_times[stage]
    }
    assert {"total_households", "enriched_panel", "model_comparison"} <= rerun_stages
    assert not {"base_panel", "construction_permits", "demographics"} & rerun_stages

    (tmp_path / "enriched_panel" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="No finished output"):
        rebuild.model_stored_panel(spark, f"{tmp_path}/enriched_panel")

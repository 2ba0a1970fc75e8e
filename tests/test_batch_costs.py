"""Check that the per-batch I/O of incremental jobs does not grow with the stored history."""

import datetime as dt
import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.io import arrivals, partitioned
from hearthline.io.arrivals import IncrementalFileSource
from hearthline.io.partitioned import PartitionedTable
from hearthline.io.tables import read_table, create_local_dataframe
from hearthline.operators import lookup
from hearthline.streaming import feed, feed_sql, responses, responses_sql
from tests.interruptions import add_file, inject_write_failure
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_inputs

NUM_FILES = 10
NOON = dt.datetime(2024, 3, 1, 12)


def updates(file_index: int) -> list[tuple]:
    """Return same-month updates for five new regions, plus the previous file's first update."""
    ids = [*range(5 * file_index, 5 * file_index + 5), max(0, 5 * file_index - 5)]
    return [
        (n, n, dt.date(2024, 1, 31), 1.0 * n, NOON, NOON + dt.timedelta(hours=n))
        for n in ids
    ]


def answers(file_index: int) -> list[tuple]:
    """Return a valid response, a synthetic malformed one, and the previous file's valid one."""
    body = json.dumps([["NAME", "state", "DP02_0001E"], ["a", "06", "10"]])
    bodies_by_id = {
        2 * file_index: body,
        2 * file_index + 1: "[[",
        max(0, 2 * file_index - 2): body,
    }
    return [(n, "households", 2020, text) for n, text in bodies_by_id.items()]


def write_incremental_files(target_dir: Path, num_files: int) -> str:
    data_dir = write_inputs(
        target_dir,
        home_values=[(n, n, "name", "msa", "CA") for n in range(5 * num_files)],
    )
    for file_index in range(num_files):
        add_file(data_dir, "value_updates", str(file_index), updates(file_index))
        add_file(data_dir, "survey_responses", str(file_index), answers(file_index))
    return data_dir


parametrize_streams = pytest.mark.parametrize(
    ("job", "sql"),
    [
        (feed.stream_update_ingest, feed_sql.STREAM_UPDATE_INGEST),
        (feed.stream_latest_values, feed_sql.STREAM_LATEST_VALUES),
        (feed.stream_division_means, feed_sql.STREAM_DIVISION_MEANS),
        (feed.stream_release_lateness, feed_sql.STREAM_RELEASE_LATENESS),
        (responses.stream_survey_rollup, responses_sql.STREAM_SURVEY_ROLLUP),
    ],
    ids=["ingest", "latest", "means", "lateness", "rollup"],
)


@parametrize_streams
def test_compacting_every_batch_preserves_stream_results(
    spark, tmp_path, monkeypatch, job, sql
):
    monkeypatch.setattr(partitioned, "COMPACT_AFTER_BATCHES", 1)
    data_dir = write_incremental_files(tmp_path, 3)
    assert_same_rows(job(spark, data_dir, files_per_batch=1), run_sql(data_dir, sql))


@parametrize_streams
def test_stream_writes_do_not_exceed_batch_size(spark, tmp_path, monkeypatch, job, sql):
    data_dir = write_incremental_files(tmp_path / "data", NUM_FILES)
    original_write = PartitionedTable._write
    rows_per_write = []

    def write_and_count_rows(table: PartitionedTable, *args) -> None:
        existing_files = set(Path(table.path).rglob("*.parquet"))
        original_write(table, *args)
        new_files = set(Path(table.path).rglob("*.parquet")) - existing_files
        rows_per_write.append(
            sum(pq.read_metadata(file).num_rows for file in new_files)
        )

    monkeypatch.setattr(PartitionedTable, "_write", write_and_count_rows)
    assert_same_rows(
        job(spark, data_dir, tmp_path / "out", files_per_batch=1),
        run_sql(data_dir, sql),
    )
    assert len(rows_per_write) >= NUM_FILES and 0 < max(rows_per_write) <= len(
        updates(1)
    )


@pytest.mark.parametrize(
    "writes_before", [0, 2], ids=["in_compaction", "after_compaction"]
)
def test_compaction_recovers_from_write_failure(
    spark, tmp_path, monkeypatch, writes_before
):
    monkeypatch.setattr(partitioned, "COMPACT_AFTER_BATCHES", 3)
    log_table = PartitionedTable(
        spark, f"{tmp_path}/log", "n int, part int, batch long", "part"
    )

    def process_batch(batch_id: int) -> None:
        batch_df = create_local_dataframe(
            spark, [(batch_id, 0), (batch_id, 1), (-1, 1)], "n int, part int"
        )
        log_table.compact(
            batch_id,
            [0, 1],
            lambda history_df: history_df.dropDuplicates(["n", "part"]),
        )
        log_table.append_batch(batch_id, batch_df)

    for batch_id in range(3):
        process_batch(batch_id)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        inject_write_failure(patch, writes_before)
        process_batch(3)
    process_batch(3)
    expected = [(-1, 1)] * 2 + [(n, part) for n in range(4) for part in (0, 1)]
    assert collect_sorted_rows(log_table.read(), "n", "part") == expected
    assert len(list(Path(log_table.path).rglob("*.parquet"))) == 4


def test_skewed_join_key_is_spread_across_all_partitions(spark, configure, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_UNPACKED_BYTES", 0)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    updates_df = spark.range(8000).selectExpr(
        "id AS update_id", "nullif(id % 2, 0) AS regionid", "DATE '2024-01-01' AS date"
    )
    regions_df = create_local_dataframe(
        spark, [(1, "Pacific")], "regionid long, division string"
    )
    partition_counts_df = (
        feed.with_status(updates_df, regions_df)
        .groupBy("status", F.spark_partition_id())
        .count()
    )
    assert Counter(row.status for row in partition_counts_df.collect()) == {
        "accepted": 8,
        "missing_key": 8,
    }
    assert max(row["count"] for row in partition_counts_df.collect()) < 700


def test_feed_files_are_read_once_and_batched_by_arrival(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(arrivals, "FILES_PER_INTAKE", 1)
    data_dir = str(tmp_path)
    source_path = f"{tmp_path}/value_updates.parquet"

    def read_new_batches() -> list[list[int]]:
        batches = []

        def record_batch(batch_df: DataFrame, _: str) -> None:
            assert not any(source_path in file for file in batch_df.inputFiles())
            batches.append(
                [
                    update_id
                    for (update_id,) in collect_sorted_rows(batch_df, "update_id")
                ]
            )

        schema = read_table(spark, data_dir, "value_updates").schema
        IncrementalFileSource(
            spark, source_path, schema, f"{tmp_path}/progress"
        ).for_each_batch(record_batch, 2)
        return batches

    add_file(data_dir, "value_updates", "first", updates(0))
    assert read_new_batches() == [[0, 0, 1, 2], [3, 4]]
    assert read_new_batches() == []
    add_file(data_dir, "value_updates", "empty", [])
    add_file(data_dir, "value_updates", "odd [name] {1} 100%", updates(1)[:1])
    assert read_new_batches() == [[5]]
    add_file(data_dir, "value_updates", "first", updates(2)[:2])
    assert read_new_batches() == [[10], [11]]

"""Helpers that simulate write failures and late-arriving files for incremental job tests."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthline.io.partitioned import PartitionedTable
from tests.support import make_input_table


def inject_write_failure(monkeypatch: pytest.MonkeyPatch, writes_before: int) -> None:
    """After `writes_before` writes, fail the next one and delete every other partition it wrote."""
    original_write = PartitionedTable._write
    call_counter = iter(range(1000))

    def failing_write(table: PartitionedTable, *args) -> None:
        existing_files = set(Path(table.path).rglob("*.parquet"))
        original_write(table, *args)
        if next(call_counter) == writes_before:
            new_files = set(Path(table.path).rglob("*.parquet")) - existing_files
            for partition_dir in sorted({file.parent for file in new_files})[::2]:
                shutil.rmtree(partition_dir)
            raise RuntimeError("simulated stop")

    monkeypatch.setattr(PartitionedTable, "_write", failing_write)


def copy_without_last_files(source: str, target: Path) -> str:
    """Copy a data directory, omitting the last file of each incremental input table."""

    def ignore_late_files(directory: str, _: list[str]) -> list[str]:
        is_incremental = Path(directory).stem in (
            "value_updates",
            "survey_responses",
            "market_panel",
        )
        return ["part-2.parquet"] if is_incremental else []

    return str(shutil.copytree(source, target, ignore=ignore_late_files))


def add_file(data_dir: str, table: str, file_stem: str, rows: list[tuple]) -> None:
    """Add or overwrite a Parquet file in an incremental input table."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(make_input_table(table, rows), table_dir / f"{file_stem}.parquet")

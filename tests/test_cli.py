"""Tests for the CLI, output directory resolution, and executor dependencies."""

import re
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from hearthline import cli
from hearthline.operators.moments import Moments
from hearthline.session import resolve_output_dir, get_shared_dir
from tests.support import read_csv_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.find_jobs())


def test_documented_jobs_match_available_jobs():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", job_docs, re.MULTILINE)) == set(
        cli.find_jobs()
    )


def test_options_are_passed_to_job(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "permits_by_division",
            small_dir,
            "--out",
            str(tmp_path),
            "--years",
            "2012..2013",
        ]
    )
    assert {
        row["year"] for row in read_csv_rows(tmp_path / "construction_permits")
    } == {"2012", "2013"}
    assert "New England" in capsys.readouterr().out


def test_report_is_written_under_job_name(spark, small_dir, tmp_path):
    cli.main(
        ["home_value_growth", small_dir, "--out", str(tmp_path), "--spans", "6", "24"]
    )
    report_df = spark.read.parquet(f"{tmp_path}/home_value_growth")
    assert report_df.columns[-2:] == ["growth_6m", "growth_24m"]


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["panel_head_tail", str(tmp_path)])
    assert "market_panel" in capsys.readouterr().err


def test_default_output_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir and first_dir.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_pickled_task_runs_without_package_installed():
    pickled_task = cloudpickle.dumps(lambda matrix: Moments.of(matrix).rows)
    worker_script = (
        "import numpy, pickle, sys; sys.modules['hearthline'] = None;"
        "print(pickle.load(sys.stdin.buffer)(numpy.eye(3)))"
    )
    assert (
        subprocess.check_output(
            [sys.executable, "-c", worker_script], input=pickled_task
        ).strip()
        == b"3"
    )

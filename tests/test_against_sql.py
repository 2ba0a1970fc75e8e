"""Check each job against its reference query in a ``*_sql`` module, where one exists."""

import importlib
import importlib.util

import pytest

from hearthline.cli import find_jobs
from tests.support import assert_same_rows, run_sql


def collect_sql_test_cases() -> list:
    cases = []
    for name, job in find_jobs().items():
        sql_module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(sql_module_name):
            if sql := getattr(
                importlib.import_module(sql_module_name), name.upper(), None
            ):
                cases.append(pytest.param(job, sql, id=name))
    return cases


def test_reference_queries_are_discovered():
    assert len(collect_sql_test_cases()) >= 55


@pytest.mark.parametrize(("job", "sql"), collect_sql_test_cases())
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, sql))

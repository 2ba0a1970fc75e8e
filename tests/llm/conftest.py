"""Fixtures providing data directories and cluster-like settings for corpus operator tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hearthline.llm.queries import TOKENIZER_FILE
from hearthline.operators import lookup
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a multi-file corpus of edge-case documents with conflicting column names."""
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    docs = documents(spark, make_edge_case_rows()).withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS}
    )
    docs.repartition(3).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="session", params=["delivered_dir", "odd_dir"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the delivered corpus and the edge-case corpus."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(configure, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force large-table code paths on small inputs: no broadcast, multiple tasks and batches."""
    monkeypatch.setattr(lookup, "MAX_UNPACKED_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 4)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    """Return the path of the tokenizer file used by the queries."""
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))

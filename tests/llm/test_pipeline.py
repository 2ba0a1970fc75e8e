"""Test the corpus pipeline end to end, and invariants shared by all document queries."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hearthline.llm import queries
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    lower,
    make_edge_case_rows,
    prose,
)
from tests.support import collect_sorted_rows

QUERIES = [
    queries.exact_duplicates,
    queries.source_mix,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.packed_sequences,
    queries.license_findings,
    queries.balanced_shards,
    queries.deduplicated_lines,
    corpus_pipeline.run,
]


def read_stage_results(spark, data_dir: str, out_dir) -> list:
    corpus_pipeline.run(spark, data_dir, str(out_dir))
    return [
        spark.read.parquet(f"{out_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_consumes_previous_stage_output(spark, delivered_dir, tmp_path):
    # No two delivered texts are within Hamming distance 3, so add a near-duplicate pair.
    near_duplicates_df = documents(
        spark, [(-1, prose(1, 3000)), (-2, f"{prose(1, 3000)} end")]
    )
    docs = queries.read_documents(spark, delivered_dir).unionByName(
        near_duplicates_df, allowMissingColumns=True
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    *stage_dfs, chunks_df = read_stage_results(spark, str(tmp_path), tmp_path / "out")
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    raw, filtered, exact_deduped, near_deduped, mixed = (
        Counter(collect_sorted_rows(df)) for df in (docs, *stage_dfs)
    )
    assert raw > filtered > exact_deduped > near_deduped
    assert {lower(row[1]) for row in exact_deduped} == {
        lower(row[1]) for row in filtered
    }
    assert mixed.keys() <= near_deduped.keys() and set(mixed.values()) == {1, 2}
    word_counts = [
        sum(len(row[1].split()) for row in rows.elements())
        for rows in (near_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    packed_counts = Counter(
        row.doc_id for row in chunks_df.where("piece = 0").collect()
    )
    assert packed_counts == Counter(row[0] for row in mixed.elements())


def test_handles_edge_case_rows_and_preserves_conflicting_columns(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *make_edge_case_rows()[-12:],
        (None, prose(77), None, None),
        (None, prose(78)),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    *stage_dfs, chunks_df = read_stage_results(spark, str(tmp_path), tmp_path / "out")
    assert all(
        set() < set(collect_sorted_rows(df)) < set(collect_sorted_rows(docs))
        for df in stage_dfs
    )
    deduped_texts = [text for (text,) in collect_sorted_rows(stage_dfs[2], "text")]
    assert len(deduped_texts) == len(set(deduped_texts)) == 9
    assert {prose(0, 60_000), prose(77), prose(78)} < set(deduped_texts)
    assert chunks_df.where("piece = 0").count() == stage_dfs[3].count()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = query(spark, str(tmp_path))
    assert result_df.collect() == [] and result_df.columns[0] == "doc_id"

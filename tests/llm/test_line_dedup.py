"""Test line deduplication against reference SQL, and incremental index updates against a rebuild."""

import random

import numpy as np
import pytest

from hearthline.io.tables import create_local_dataframe
from hearthline.llm import line_dedup, queries, queries_sql
from hearthline.llm.cuckoo import CuckooFilter
from hearthline.llm.line_dedup import LineIndex, drop_common_lines
from tests.llm.corpora import documents
from tests.support import assert_same_rows, read_input, collect_sorted_rows, run_sql

LINE = "a line of twenty-six chars"


def reference_line_dedup(texts: dict[int, str]) -> list[tuple]:
    def should_keep_line(line: str, doc_id: int) -> bool:
        matching_doc_ids = [n for n, text in texts.items() if line in text.split("\n")]
        return len(matching_doc_ids) < 3 or doc_id == max(matching_doc_ids)

    lines = {
        n: [line for line in texts[n].split("\n") if should_keep_line(line, n)]
        for n in texts
    }
    return [(n, "\n".join(lines[n])) for n in sorted(texts)]


def test_query_returns_what_its_sql_states(spark, corpus_dir):
    table = read_input(corpus_dir, "documents")
    expected = run_sql(corpus_dir, queries_sql.DEDUPLICATED_LINES, documents=table)
    assert_same_rows(queries.deduplicated_lines(spark, corpus_dir), expected)
    assert any(expected["n_dropped"].to_pylist())


def test_query_matches_sql_when_filters_exceed_broadcast_limit(
    spark, odd_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_PROBES_PER_TASK", 20)
    test_query_returns_what_its_sql_states(spark, odd_dir)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rng = random.Random(0)
    line_ids_by_doc = {
        n: rng.choices(range(4 if n < 5 else 60), k=6) for n in range(40)
    }
    texts = {
        n: "\n".join(f"{LINE} {line_id}" for line_id in line_ids)
        for n, line_ids in line_ids_by_doc.items()
    }

    def select_texts(doc_ids) -> dict[int, str]:
        return {n: texts[n] for n in doc_ids}

    def assert_matches_reference(index: LineIndex, doc_ids) -> None:
        cleaned_df = index.clean(documents(spark, select_texts(doc_ids).items()))
        assert collect_sorted_rows(
            cleaned_df, "doc_id", "text"
        ) == reference_line_dedup(select_texts(doc_ids))

    initial_index = LineIndex.empty(spark, shards=2).insert(
        documents(spark, select_texts(range(5)).items())
    )
    full_index = initial_index.insert(
        documents(spark, select_texts(range(3, 40)).items())
    )
    assert_matches_reference(full_index, range(40))
    filter_sizes = [
        sum(len(row["filter"]) for row in index.filters.collect())
        for index in (initial_index, full_index)
    ]
    assert filter_sizes[0] < filter_sizes[1]

    full_index.save(f"{tmp_path}/index")
    reduced_index = LineIndex.load(spark, f"{tmp_path}/index").delete(
        spark.range(20, 99).toDF("doc_id")
    )
    assert_matches_reference(reduced_index, range(20))
    reverted_index = reduced_index.delete(spark.range(5, 20).toDF("doc_id"))
    assert collect_sorted_rows(reverted_index.counts) == collect_sorted_rows(
        initial_index.counts
    )
    assert collect_sorted_rows(reverted_index.references) == collect_sorted_rows(
        initial_index.references
    )
    filter_bytes = b"".join(row["filter"] for row in reverted_index.filters.collect())
    assert (
        np.count_nonzero(np.frombuffer(filter_bytes, "<u2"))
        == initial_index.counts.where("n_docs >= 3").count()
    )


def test_rows_with_same_doc_id_count_as_one_document(spark):
    two_docs_df = documents(
        spark, [(1, LINE), (1, LINE), (None, LINE), (None, f"{LINE}\nx")]
    )
    assert collect_sorted_rows(
        drop_common_lines(two_docs_df), "doc_id", "text"
    ) == collect_sorted_rows(two_docs_df, "doc_id", "text")
    three_docs_df = two_docs_df.union(documents(spark, [(0, f"{LINE}\n\n{LINE}")]))
    index = LineIndex.empty(spark, shards=1).insert(three_docs_df)
    assert collect_sorted_rows(index.clean(three_docs_df)) == [
        (None, "", 1, [0]),
        (None, "x", 2, [0]),
        (0, "", 3, [0, 2]),
        *[(1, LINE, 1, [])] * 2,
    ]
    index_without_null_id = index.delete(
        create_local_dataframe(spark, [(None,)], "doc_id long")
    )
    assert collect_sorted_rows(index_without_null_id.counts, "n_docs", "owner") == [
        (2, 1)
    ]


def test_load_raises_for_incomplete_index(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LineIndex.load(spark, str(tmp_path))


def test_cuckoo_filter_remove_preserves_other_entries():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 120_000)
    cuckoo_filter = CuckooFilter.of(hashes[:6000].tolist())
    assert all(map(cuckoo_filter.add, hashes[6000:15_000].tolist()))
    assert all(map(cuckoo_filter.remove, hashes[:5000].tolist()))
    deserialized_filter = CuckooFilter(bytes(cuckoo_filter))
    assert deserialized_filter.may_contain(hashes[5000:15_000]).all()
    assert (
        deserialized_filter.may_contain(np.r_[hashes[:5000], hashes[15_000:]]).mean()
        < 3e-4
    )
    assert not all(map(deserialized_filter.add, hashes[15_000:].tolist()))

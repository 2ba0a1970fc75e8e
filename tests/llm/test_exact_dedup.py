"""Test exact deduplication against reference SQL and across batch and partition boundaries."""

import pytest
from pyspark.sql import functions as F

from hearthline.llm import exact_dedup, queries, queries_sql
from hearthline.llm.exact_dedup import drop_exact_duplicates, find_copies
from tests.llm.corpora import documents
from tests.support import assert_same_rows, read_input, collect_sorted_rows, run_sql


def test_query_matches_reference_sql(spark, corpus_dir):
    table = read_input(corpus_dir, "documents")
    expected = run_sql(corpus_dir, queries_sql.EXACT_DUPLICATES, documents=table)
    assert_same_rows(queries.exact_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_merges_duplicate_groups_across_partitions(spark, as_if_large, keep, choose):
    texts = {
        n: "hot" if n % 3 else f"the same long opening, then {n % 11}"
        for n in range(150)
    }
    groups = {text: [n for n in texts if texts[n] == text] for text in texts.values()}
    result_df = find_copies(documents(spark, texts.items()), keep)
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (n, choose(groups[text]), len(groups[text]), n == choose(groups[text]))
        for n, text in texts.items()
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *_: F.lit(1).cast("long"))
    rows = [(n, f"the same long opening, then {n % 3}") for n in range(60)]
    actual = collect_sorted_rows(
        find_copies(documents(spark, rows)), "doc_id", "keep_id", "group_size"
    )
    assert actual == [(n, n % 3, 20) for n in range(60)]


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (1, "c"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = find_copies(docs).where("kept")
    assert collect_sorted_rows(deduplicated_df, "doc_id", "group_size") == [
        (None, 2),
        (1, 1),
        (1, 4),
    ]
    assert collect_sorted_rows(drop_exact_duplicates(docs), "doc_id", "text") == [
        (None, "b"),
        (1, "a"),
        (1, "c"),
    ]


def test_rejects_invalid_keep_option(spark):
    with pytest.raises(ValueError, match="smallest, largest"):
        find_copies(documents(spark, []), keep="newest")

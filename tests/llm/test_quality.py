"""Test quality metrics against a Python reference, and adaptive per-group thresholds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthline.llm import quantile_sketch, queries
from hearthline.llm.quality import QualityPolicy, drop_low_quality, evaluate_quality
from tests.llm.corpora import documents, prose, read_table_rows, split_words
from tests.support import collect_sorted_rows


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_python_reference(spark, corpus_dir):
    results = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = {
        row["doc_id"]: reference_quality_counts(row["text"])
        for row in read_table_rows(corpus_dir)
    }
    assert {row.doc_id: row[1:7] for row in results} == expected
    assert not any(row.kept and row.base_failed for row in results)


def test_quality_filter_matches_held_out_labels(spark, delivered_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(delivered_dir, "labels")
    }
    results = (
        queries.quality_verdicts(spark, delivered_dir)
        .where("NOT base_failed")
        .collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in results if row.doc_id in labels
    )
    assert confusion_matrix[1, False] == confusion_matrix[0, True] == 0
    assert min(confusion_matrix[1, True], confusion_matrix[0, False]) > 10


def test_thresholds_adapt_to_language_and_source(spark, as_if_large):
    def make_code_text(seed: int) -> str:
        return prose(seed).replace(" ", " $")

    def make_long_word_text(seed: int) -> str:
        return prose(seed, letters=11)

    rows = [(n, prose(n), "en", "web") for n in range(100)]
    rows += [(n, make_code_text(n), "en", None) for n in range(100, 120)]
    rows += [(n, make_long_word_text(n), "de", "web") for n in range(120, 140)]
    outliers = [
        (200, make_code_text(100), "en", "web"),
        (201, make_long_word_text(120), "en", "web"),
        (202, prose(0), "de", "rare"),
        (203, make_long_word_text(120), "xx", "web"),
    ]
    inliers = [
        (204, make_long_word_text(121), "de", "rare"),
        (205, prose(1), None, None),
    ]
    docs = documents(spark, rows + outliers + inliers)
    rejected_df = evaluate_quality(docs, QualityPolicy(min_group_docs=20)).where(
        "NOT kept"
    )
    assert collect_sorted_rows(rejected_df, "doc_id", "broken_rules") == [
        (200, ["symbols"]),
        *[(n, ["word_length"]) for n in (201, 202, 203)],
    ]


def test_base_filter_boundaries_with_null_and_duplicate_ids(spark):
    half_repeated = " ".join([prose(1, 15), prose(2, 30), prose(1, 15)])
    over_half_repeated = " ".join([prose(1, 15), prose(2, 29), prose(1, 15)])
    valid_rows = [(None, prose(3, 50)), (1, half_repeated), (1, half_repeated)]
    docs = documents(
        spark, [*valid_rows, (None, prose(3, 49)), (1, over_half_repeated), (2, None)]
    )
    assert collect_sorted_rows(drop_low_quality(docs), "doc_id", "text") == valid_rows


def test_merged_sketches_estimate_global_quantiles(spark):
    df = spark.range(3000).select(
        (F.col("id") % 7).alias("part"), F.col("id").alias("x")
    )
    value_col = F.greatest(F.col("x") - 500, F.lit(0)) ** 2 / 1e4
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(df, ["part"], {"v": value_col}), []
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quantile_sketch.sketch(df, [], {"v": value_col})
    )
    actual = quantile_sketch.estimate_quantiles(
        merged_df, [], a=0.1, b=0.2, c=0.5, d=1.0
    ).first()
    values = np.maximum(np.arange(3000) - 500, 0) ** 2 / 1e4
    expected = np.quantile(values, [0.1, 0.2, 0.5, 1.0], method="inverted_cdf")
    assert (actual.n, actual.a) == (3000, 0)
    assert actual[2:] == pytest.approx(expected, rel=quantile_sketch.RELATIVE_ERROR)

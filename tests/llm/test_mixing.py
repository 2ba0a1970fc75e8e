"""Test mixing targets against a reference allocation, and the exactness of sampling thresholds."""

from collections import Counter, defaultdict

import pytest

from hearthline.llm import mixing, queries
from hearthline.llm.mixing import mix_sources, named_weights, plan_mixtures
from tests.llm.corpora import documents, read_table_rows, split_words
from tests.support import collect_sorted_rows


def reference_capped_allocation(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(
            weights[source] for source in sources if source not in capped
        )
        shares = {
            source: remaining_budget * weights[source] / total_weight
            for source in sources
            if source not in capped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_each_source_is_within_half_a_document_of_target(spark, corpus_dir):
    doc_sizes, source_sizes = {}, Counter()
    for row in read_table_rows(corpus_dir):
        doc_sizes[row["doc_id"]] = len(split_words(row["text"]))
        source_sizes[row["source"]] += doc_sizes[row["doc_id"]]
    plan = defaultdict(list)
    targets = reference_capped_allocation(source_sizes)
    for row in queries.source_mix(spark, corpus_dir).collect():
        plan[row.source].append(row)
        assert (row.size, row.source_size) == (
            doc_sizes.pop(row.doc_id),
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
    assert not doc_sizes
    for source, rows in plan.items():
        deviation = sum(row.taken for row in rows) - targets[source]
        assert abs(deviation) <= max(row.size for row in rows) / 2 + 1e-6


def test_refined_thresholds_yield_exact_nested_samples(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 4)
    docs = documents(
        spark, [(n, "word", "en", "big" if n % 4 else None) for n in range(400)]
    )
    plan = plan_mixtures(
        docs, named_weights({"big": 1, None: 1}), [0.1, 0.4, 0.9]
    ).collect()
    sampled_ids = defaultdict(set)
    for row in plan:
        sampled_ids[row.budget, row.source] |= {row.doc_id} if row.copies else set()
    assert [len(sampled_ids[budget, "big"]) for budget in (0.1, 0.4, 0.9)] == [
        20,
        80,
        260,
    ]
    assert [len(sampled_ids[budget, None]) for budget in (0.1, 0.4, 0.9)] == [
        20,
        80,
        100,
    ]
    assert sampled_ids[0.1, "big"] < sampled_ids[0.4, "big"] < sampled_ids[0.9, "big"]


def test_mix_matches_plan_regardless_of_partitioning(spark):
    rows = [(n, "word " * (n % 9), "en", "abc"[n % 3]) for n in range(90)]
    docs = documents(
        spark, [*rows, rows[4], (None, "no id", "en", "a"), (91, None, "en", "b")]
    )
    weights = named_weights({"a": 1, "b": 3})
    planned_copies = Counter()
    for row in plan_mixtures(docs, weights, [0.7], max_passes=3).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed_df = mix_sources(docs.repartition(5), weights, 0.7, max_passes=3)
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "source")) == +planned_copies
    assert {source for _, source in +planned_copies} == {"a", "b"}
    assert max(planned_copies.values()) > 1


def test_oversized_budget_caps_each_source_at_max_passes(spark):
    docs = documents(spark, [(1, "a b", "en", "x"), (2, "c", "en", "y")])
    plan_df = plan_mixtures(docs, named_weights({}, default=1), [9.0], max_passes=2)
    assert collect_sorted_rows(plan_df, "doc_id", "target", "copies") == [
        (1, 4.0, 2),
        (2, 2.0, 2),
    ]

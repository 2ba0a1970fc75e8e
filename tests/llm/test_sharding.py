"""Test shard assignment against sequential best fit, plus balance, slot order and output files."""

import hashlib
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthline.llm import queries, sharding
from hearthline.llm.sharding import assign_shards, write_shards
from tests.llm.brute_force import pack_sequentially
from tests.llm.corpora import documents, read_table_rows
from tests.support import collect_sorted_rows


def validate_and_measure_shards(rows: list) -> list[int]:
    """Assert that each shard's slots are contiguous and return the sorted shard sizes in bytes."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(r.slot for r in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return sorted(sum(row.size for row in shard_rows) for shard_rows in shards.values())


def test_query_keeps_all_documents_and_colocates_duplicates(spark, corpus_dir):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_table_rows(corpus_dir)
    }
    rows = queries.balanced_shards(spark, corpus_dir).collect()
    assert sorted((*row[:4], row.grown_shard) for row in rows) == [
        (n, len(text) + 8, zlib.crc32(text), "bytes", None)
        for n, text in sorted(texts.items())
    ]
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert {row.shard for row in rows} == set(range(24))
    assert len(validate_and_measure_shards(rows)) == 24


def test_shard_sizes_are_balanced(spark, delivered_dir):
    shard_sizes = validate_and_measure_shards(
        queries.balanced_shards(spark, delivered_dir).collect()
    )
    assert shard_sizes[-1] <= 1.002 * shard_sizes[0]


def test_isolates_skewed_group_and_balances_remaining_shards(spark, as_if_large):
    rows = [(n, "copy" * 9 if n % 2 else f"{n}" + "x" * (n % 37)) for n in range(600)]
    *other_sizes, skewed_size = validate_and_measure_shards(
        assign_shards(documents(spark, rows), shards=6).collect()
    )
    assert (skewed_size, len(other_sizes)) == (300 * 44, 5)
    assert other_sizes[-1] - other_sizes[0] <= 20


def test_fixed_capacity_matches_sequential_best_fit(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(sharding, "_RANKS_PER_BLOCK", 4)
    texts = [f"{n % 130:03}" + "x" * (n % 130 % 7 * 9) for n in range(150)] + [
        "y" * 500
    ]
    sizes = Counter()
    for text in texts:
        sizes[text] += len(text) + 8
    sorted_texts = sorted(
        sizes, key=lambda text: (-sizes[text], hashlib.sha256(text.encode()).digest())
    )
    expected = dict(
        zip(
            sorted_texts, pack_sequentially([sizes[text] for text in sorted_texts], 200)
        )
    )
    assigned_df = assign_shards(documents(spark, enumerate(texts)), capacity=200)
    assert collect_sorted_rows(assigned_df, "text", "shard") == sorted(
        (text, expected[text]) for text in texts
    )


def test_size_rounding_respects_shard_capacity(spark):
    rows = [(n, "x" * (33_310 + n)) for n in range(30)]
    shard_sizes = validate_and_measure_shards(
        assign_shards(documents(spark, rows), capacity=100_000).collect()
    )
    assert shard_sizes[-1] <= 100_000 and len(shard_sizes) < 15


def test_writes_null_and_duplicate_rows_in_slot_order(spark, tmp_path):
    rows = [
        (2, "a", "en", "x"),
        (2, "a", "en", "x"),
        (None, None, None, "x"),
        (1, "b", "en", None),
    ]
    docs = documents(spark, rows).withColumn("slot", F.lit("old"))
    write_shards(
        assign_shards(docs, shards=3, group=F.col("source")), f"{tmp_path}/out"
    )
    shards = [
        pq.read_table(file).to_pydict() for file in sorted(tmp_path.rglob("*.parquet"))
    ]
    actual = [(shard["doc_id"], shard["slot"]) for shard in shards]
    assert actual == [([None, 2, 2], [0, 1, 2]), ([1], [0])]


@pytest.mark.parametrize("options", [{}, {"shards": 2, "capacity": 9}, {"shards": 0}])
def test_requires_exactly_one_of_shards_or_capacity(spark, options):
    with pytest.raises(ValueError, match="either"):
        assign_shards(documents(spark, []), **options)

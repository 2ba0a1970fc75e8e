"""Test SimHash fingerprints and near-duplicate clusters against an all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash

from hearthline.io.tables import create_local_dataframe
from hearthline.llm import components, queries
from hearthline.llm.components import connected_components
from hearthline.llm.simhash import find_near_duplicate_edges, drop_near_duplicates
from tests.llm.corpora import documents, lower, prose, read_table_rows, split_words
from tests.support import collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    words = split_words(lower(text))
    starts = range(max(len(words) - 2, 1)) if words else []
    shingles = [" ".join(words[i : i + 3]).encode() for i in starts]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, edges) -> dict:
    clusters = {node: {node} for node in nodes}
    for a, b in edges:
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {node: min(cluster) for node, cluster in clusters.items()}


def find_pairs_within_distance(fingerprints: dict, max_distance: int = 3) -> list:
    pairs = (
        (a, b, (fingerprints[a] ^ fingerprints[b]) % 2**64)
        for a in fingerprints
        for b in fingerprints
        if a < b
    )
    return [
        (a, b) for a, b, diff_bits in pairs if diff_bits.bit_count() <= max_distance
    ]


def test_query_matches_all_pairs_comparison(spark, corpus_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows(corpus_dir)
    }
    canonical_ids = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, corpus_dir)) == [
        (n, f"{fingerprints[n]:016x}", canonical_ids[n], canonical_ids[n] == n)
        for n in sorted(fingerprints)
    ]


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 1024), (3, 40), (1, 30)])
def test_skewed_buckets_preserve_connectivity(
    spark, as_if_large, distance, bucket_size
):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(1, 5)) for _ in range(300))
    fingerprints = {
        (base_fingerprint ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
    }
    df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(find_near_duplicate_edges(df, distance, bucket_size))
    expected = reference_connected_components(
        fingerprints, find_pairs_within_distance({n: n for n in fingerprints}, distance)
    )
    assert reference_connected_components(fingerprints, edges) == expected
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_connected_components_on_long_path_and_star_graphs(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 60)
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 1)
    edges = (
        [(n, n + 1) for n in range(600)]
        + [(-1, -n) for n in range(2, 300)]
        + [(900, 900)]
    )
    random.Random(0).shuffle(edges)
    roots = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert reference_connected_components(
        roots, roots.items()
    ) == reference_connected_components(roots, edges)
    assert (len(roots), len(set(roots.values()))) == (901, 3)


def test_keeps_one_row_per_cluster(spark, as_if_large):
    text, other_text = prose(1, 3000), prose(2)
    rows = [(5, text), (3, f"{text} end"), (3, f"{text} end"), (None, text.upper())]
    rows += [(None, other_text), (None, other_text), (8, None), (7, " "), (3, prose(3))]
    actual = collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
    )
    assert set(actual) == {
        (3, f"{text} end"),
        (None, other_text),
        (7, " "),
        (3, prose(3)),
    }
    assert len(actual) == 4

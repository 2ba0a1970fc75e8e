"""Near-duplicate detection using SimHash (Charikar, 2002) with pigeonhole blocking.

Fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` blocks, so a
self-join on blocks finds every near-duplicate pair. No pair is missed, but the pairs are never
materialized: each bucket emits only the edges needed to connect its near duplicates.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.io.tables import checkpoint_table
from hearthline.llm.components import connected_components, label_local_components
from hearthline.llm.rows import filter_by_decisions, checkpoint_with_batch_limit
from hearthline.llm.text import ascii_lower, row_key, text_or_empty, words
from hearthline.operators.layout import repartition_small_input
from hearthline.operators.lookup import skew_safe_join

FINGERPRINT_BITS = 64
BUCKET_SIZE = 1024
_HASH_BATCH_SIZE = 1 << 15


def find_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster documents into connected components of near-duplicate fingerprints.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in
    the component), ``kept`` (whether this is that canonical document) and ``row_key``. Texts
    without words have fingerprint zero and are matched like any other. A null id is canonical only
    if its component has no non-null id. Duplicate rows get the same result.
    """
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    fingerprinted = checkpoint_with_batch_limit(
        compute_fingerprints(docs, shingle_words)
    )
    groups = fingerprinted.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    groups = checkpoint_table(groups)
    components = connected_components(
        find_near_duplicate_edges(groups.select("fingerprint"), max_distance)
    )
    duplicates = checkpoint_table(
        groups.join(components.toDF("fingerprint", "root"), "fingerprint", "left")
        .where(F.col("root").isNotNull() | (F.col("n") > 1))
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    )
    canonical_docs = checkpoint_table(
        duplicates.groupBy("root").agg(F.min("first").alias("leader"))
    )
    canonical_lookup = checkpoint_table(
        skew_safe_join(duplicates, canonical_docs, "root", "fingerprint").select(
            "fingerprint", "leader"
        )
    )
    canonical = F.coalesce("leader", sort_key)
    return skew_safe_join(
        fingerprinted, canonical_lookup, "fingerprint", "row_key", "left"
    ).select(
        "doc_id",
        "fingerprint",
        canonical["doc_id"].alias("component_id"),
        (canonical["row_key"] == F.col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one unchanged row per :func:`find_near_copies` component, even if that row is repeated."""
    decisions = find_near_copies(docs, shingle_words, max_distance)
    return filter_by_decisions(docs, row_key(docs), decisions, once=True)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's ``fingerprint``: the bits set in over half of its shingle hashes.

    Shingles are lowercased words joined by spaces and hashed with XXH64. A text with fewer than
    ``shingle_words`` words is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    texts = repartition_small_input(
        docs.select("doc_id", row_key(docs).alias("row_key"), "text"), "row_key"
    )
    tokenized = texts.select(
        "doc_id", "row_key", words(ascii_lower(text_or_empty())).alias("words")
    )

    def hash_shingle(start: Column) -> Column:
        shingle = [F.get("words", start + offset) for offset in range(shingle_words)]
        return F.xxhash64(F.concat_ws(" ", *shingle))

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    hashes = F.when(F.size("words") > 0, F.transform(starts, hash_shingle)).otherwise(
        F.array()
    )
    hashed = tokenized.select("doc_id", "row_key", hashes.alias("hashes"))
    schema = hashed.select(
        "doc_id", "row_key", F.lit(0).cast("long").alias("fingerprint")
    ).schema
    return hashed.mapInArrow(_compute_simhash_batches, schema)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct fingerprints as all near-duplicate pairs would.

    A bucket holds the fingerprints that share a block. Buckets larger than ``bucket_size`` are
    never collected: their varying bits are split into blocks again, by the pigeonhole principle.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "max_distance must be from 0 to the base-2 logarithm of bucket_size"
        )
    initial_masks = F.array(
        *[F.lit(mask).cast("long") for mask in _build_block_masks(max_distance + 1)]
    )
    members = fingerprints.select("fingerprint", F.explode(initial_masks).alias("mask"))
    edges = []
    while True:
        block = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block")
        members = members.select("fingerprint", F.struct("mask", block).alias("bucket"))
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("n"), varying_bits.alias("varying")
        )
        refined_masks = _refine_block_masks(F.col("varying"), max_distance + 1).alias(
            "finer"
        )
        oversized = checkpoint_table(
            bucket_stats.where(F.col("n") > bucket_size).select("bucket", refined_masks)
        )
        if oversized.isEmpty():
            edges.append(_verify_candidates(members, max_distance))
            return checkpoint_table(reduce(DataFrame.union, edges))
        members = skew_safe_join(members, oversized, "bucket", "fingerprint", "left")
        edges.append(
            _verify_candidates(members.where(F.col("finer").isNull()), max_distance)
        )
        members = checkpoint_table(
            members.select("fingerprint", F.explode("finer").alias("mask")).distinct()
        )


def _build_block_masks(num_blocks: int) -> list[int]:
    masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refine_block_masks(varying_bits: Column, num_blocks: int) -> Column:
    """Build masks that each combine a bucket's shared bits with one block of ``varying_bits``."""
    bits = F.filter(
        F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)),
        lambda bit: F.getbit(varying_bits, bit) == 1,
    )

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(bits, lambda _, i: i % num_blocks == block)
        one = F.lit(1).cast("long")
        return F.aggregate(
            block_bits,
            F.bitwise_not(varying_bits),
            lambda acc, bit: acc.bitwiseOR(F.call_function("shiftleft", one, bit)),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), build_mask)


def _verify_candidates(members: DataFrame, max_distance: int) -> DataFrame:
    buckets = members.groupBy("bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )
    candidates = buckets.where(F.size("members") > 1).select("members")
    return candidates.mapInArrow(
        partial(_find_edges_in_buckets, max_distance=max_distance), "a long, b long"
    )


def _iter_list_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    values = column.values.to_numpy()
    offsets = column.offsets.to_pylist()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def _compute_simhash_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        majority = np.zeros((len(batch), FINGERPRINT_BITS), bool)
        for row, hashes in enumerate(_iter_list_arrays(batch["hashes"])):
            chunks = np.split(
                hashes, range(_HASH_BATCH_SIZE, len(hashes), _HASH_BATCH_SIZE)
            )
            bits = (
                np.unpackbits(chunk.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
                for chunk in chunks
            )
            majority[row] = (
                sum(chunk.sum(0, np.uint32) for chunk in bits) > len(hashes) // 2
            )
        fingerprints = pa.array(np.packbits(majority).view(np.int64))
        yield batch.drop_columns("hashes").append_column("fingerprint", fingerprints)


def _find_edges_in_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for members in _iter_list_arrays(batch["members"]):
            bits = members.view(np.uint64)
            adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
            if np.count_nonzero(adjacency) > len(members):
                roots = members[
                    label_local_components(len(members), *np.nonzero(adjacency))
                ]
                edges.append(np.stack([members, roots])[:, members != roots])
        if edges:
            yield pa.record_batch(list(np.hstack(edges)), ["a", "b"])

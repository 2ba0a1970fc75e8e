"""Connected components by repeated local contraction; no task ever needs a whole component."""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.io.tables import checkpoint_table
from hearthline.operators.lookup import skew_safe_join

_BATCHES_AT_ONCE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its component's ``root``. Ids are longs.

    Each task contracts its local edges. A node seen by several tasks connects their roots, and
    those edges form the much smaller graph of the next iteration. Roots are chosen pseudorandomly,
    so the number of iterations is logarithmic even for a chain of ascending ids.
    """
    levels = []
    while not levels or not edges.isEmpty():
        symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
        # Rebalancing co-locates a node's edges, but splits partitions skewed by high-degree nodes.
        local_roots = symmetric_edges.hint("rebalance", "a").mapInArrow(
            partial(_contract_edges, seed=len(levels)), "node long, root long"
        )
        level = checkpoint_table(
            local_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
        )
        levels.append(level.select("node", F.array_min("roots").alias("root")))
        root_edges = level.select(
            F.array_min("roots").alias("a"), F.explode("roots").alias("b")
        )
        edges = root_edges.where(F.col("a") != F.col("b"))
    labels = levels.pop()
    for level in reversed(levels):
        joined = skew_safe_join(
            level, labels.toDF("root", "top"), "root", "node", "left"
        )
        labels = checkpoint_table(
            joined.select("node", F.coalesce("top", "root").alias("root"))
        )
    return labels


def label_local_components(
    size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``0 .. size - 1`` with the smallest node in its connected component."""
    root = np.arange(size)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def _contract_edges(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(batches, _BATCHES_AT_ONCE)):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        _, first_indices, rank = np.unique(
            _mix64(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = nodes[label_local_components(len(nodes), *np.split(rank, 2))]
        yield pa.record_batch({"node": nodes, "root": roots})


def _mix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a bijective hash to 64-bit values, using the SplitMix64 multipliers."""
    mixed = values.view(np.uint64) + np.uint64(seed)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(multiplier)
    return mixed

"""Distributed regression trees, trained level by level from histograms aggregated in Spark.

This is the algorithm behind MLlib's random forest (Panda et al., "PLANET", 2009), without the
sample weight and node ID that MLlib stores per row and tree. Each row is stored as a few bytes of
bin indices. Its weights come from a hash of its key, and its nodes are recomputed in every pass.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.io.tables import cached
from hearthline.models.splits import OpenNode, SplitCandidates, TreeBuilder, Tree
from hearthline.operators.bootstrap import poisson_counts
from hearthline.operators.layout import task_count

# Each task emits a histogram per open node, so use few tasks unless the row limit requires more.
_TASK_ROWS = (125_000, 1_000_000)
_FEW_TASKS = 24
_BATCHES_PER_BLOCK = 3
_NODES_PER_SHEET = 32
# Approximate bytes of partial histograms per reduce task, and minimum chunks (sheets) per task.
_ADDED_BYTES = 64 << 20
_SHEETS_PER_TASK = 16


@dataclass(frozen=True)
class TreeEnsemble:
    """Trained trees and feature importances (mean share of a tree's squared error reduction)."""

    questions: SplitCandidates
    trees: tuple[Tree, ...]
    shares: np.ndarray

    def mean_votes(self, values_col: str, variants: Sequence[Sequence[int]]) -> Column:
        """Return the mean prediction per variant, a list of feature indices into ``values_col``."""

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
                rows = pa.concat_arrays(block_batches)
                features = rows.flatten().to_numpy().reshape(len(rows), -1).T.copy()
                means = self._variant_means(features, np.array(variants)).T.ravel()
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(variants)
                yield pa.ListArray.from_arrays(offsets, means)

        return F.arrow_udf(predict, "array<double>")(values_col)

    def _variant_means(self, values: np.ndarray, variants: np.ndarray) -> np.ndarray:
        """Predict each variant, rescoring only the rows that differ from the first variant."""
        baseline, *others = variants
        means = np.tile(self._means(values[baseline]), (len(variants), 1))
        for mean, indices in zip(means[1:], others):
            changed = indices != baseline
            rows = np.flatnonzero(
                (values[indices[changed]] != values[baseline[changed]]).any(axis=0)
            )
            if len(rows):
                mean[rows] = self._means(
                    [values[index].take(rows) for index in indices]
                )
        return means

    def _means(self, features: Sequence[np.ndarray]) -> np.ndarray:
        decisions = self.questions.answers(features)
        total = np.zeros(len(features[0]))
        for tree in self.trees:
            leaves, leaf_indices = tree.descend(decisions, len(total))
            total += tree.value[leaves].take(leaf_indices, mode="clip")
        return total / len(self.trees)


def train_trees(
    train_df: DataFrame,
    questions: SplitCandidates,
    trees: int,
    max_depth: int,
    histogram_mb: int,
    row_count: int,
) -> TreeEnsemble:
    """Train trees on Poisson bootstrap samples of all (``lot``, ``label``, feature groups) rows.

    ``lot`` is a seeded hash of the row key. Each feature group is one column: numeric features come
    first, as doubles, followed by the 1-based index of the active dummy in each one-hot group.
    Rows are summed in hash order and the task count depends only on ``row_count``, so the trees do
    not depend on the storage layout or the number of cores.
    """
    num_tasks = max(
        min(_FEW_TASKS, math.ceil(row_count / _TASK_ROWS[0])),
        math.ceil(row_count / _TASK_ROWS[1]),
    )
    binned = _bin_features(train_df, questions)
    partitioned = binned.repartition(num_tasks, "lot").sortWithinPartitions(
        *binned.columns
    )
    blocks = partitioned.mapInArrow(
        _pack_blocks, "lots binary, labels binary, bins binary"
    )
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, trees, np.uint64
    ) | np.uint64(1)
    builders = [
        TreeBuilder(questions, max_depth, multiplier) for multiplier in multipliers
    ]
    nodes_per_pass = max(1, (histogram_mb << 20) // _node_histogram_bytes(questions))
    pending = [OpenNode(builder) for builder in builders]
    with cached(blocks):
        while pending:
            # Process the deepest nodes first to limit the parent histograms held in memory.
            pending, nodes = pending[:-nodes_per_pass], pending[-nodes_per_pass:]
            histograms = _compute_histograms(blocks, num_tasks, questions, nodes)
            for node, histogram in zip(nodes, histograms, strict=True):
                pending += node.split(histogram)
    importances = sum(
        builder.gains / (builder.gains.sum() or 1) for builder in builders
    )
    trained_trees = tuple(builder.tree() for builder in builders)
    return TreeEnsemble(
        questions, trained_trees, importances / (importances.sum() or 1)
    )


def _node_histogram_bytes(questions: SplitCandidates) -> int:
    return questions.bin_count * np.dtype(complex).itemsize


def _compute_histograms(
    blocks: DataFrame,
    num_tasks: int,
    questions: SplitCandidates,
    nodes: Sequence[OpenNode],
) -> Iterator[np.ndarray]:
    """Yield each node's histogram over all rows, shuffling partials by node chunk (``sheet``).

    More rows produce more partial histograms, so chunks get smaller and use more reduce tasks.
    """
    offsets_by_builder = {}
    for index, node in enumerate(nodes):
        offsets_by_builder.setdefault(node.sapling, {})[node.number] = (
            index * questions.bin_count
        )
    # With more rows, trees stay identical to a greater depth. Traverse identical trees only once.
    unique_trees = {}
    for builder, node_offsets in offsets_by_builder.items():
        tree = builder.tree()
        offsets = np.full(len(tree.value), -1)
        offsets[list(node_offsets)] = list(node_offsets.values())
        tree_key = (
            tree.question.tobytes(),
            tree.child.tobytes(),
            frozenset(node_offsets),
        )
        *_, samples = unique_trees.setdefault(tree_key, (tree, offsets >= 0, []))
        samples.append((builder.multiplier, offsets))
    nodes_per_task = max(
        1, _ADDED_BYTES // (num_tasks * _node_histogram_bytes(questions))
    )
    nodes_per_chunk = min(
        _NODES_PER_SHEET, math.ceil(nodes_per_task / _SHEETS_PER_TASK)
    )
    num_reducers = task_count(
        blocks.sparkSession, len(nodes), nodes_per_chunk, nodes_per_task
    )
    count_bins = partial(
        _count, questions, list(unique_trees.values()), len(nodes), nodes_per_chunk
    )
    schema = "sheet long, sums binary"
    partials = blocks.mapInArrow(count_bins, schema).withColumn(
        "part", F.spark_partition_id()
    )
    by_chunk = partials.repartition(num_reducers, "sheet").groupBy("sheet")
    chunks = by_chunk.applyInArrow(_add_parts, schema).toArrow()
    for row in np.argsort(chunks["sheet"].to_numpy()):
        sums = np.frombuffer(chunks["sums"][row].as_py(), complex)
        yield from sums.reshape(-1, questions.bin_count)


def _bin_features(df: DataFrame, questions: SplitCandidates) -> DataFrame:
    """Replace the feature groups with their bin indices, packing several into each long."""
    bins = []
    for group_index, (name, dtype) in enumerate(df.dtypes[2:]):
        if dtype != "double":
            bins.append(name)
        elif len(thresholds := questions.thresholds[group_index]):
            # Bucketizer's lower bounds are inclusive, but a threshold must be strictly exceeded.
            splits = [-math.inf, *np.nextafter(thresholds, math.inf).tolist(), math.inf]
            bins.append(f"bin_{group_index}")
            bucketizer = Bucketizer(splits=splits, inputCol=name, outputCol=bins[-1])
            df = bucketizer.transform(df)
        else:
            bins.append("0")
    words, bits = {}, 8 * questions.bin_type.itemsize
    for group_index, bin_expr in enumerate(bins):
        word, shift = divmod(group_index * bits, 64)
        words.setdefault(f"word_{word}", []).append(
            f"shiftleft(bigint({bin_expr}), {shift})"
        )
    packed = [f"{' | '.join(exprs)} AS {name}" for name, exprs in words.items()]
    return df.selectExpr("lot", "label", *packed)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into binary blocks so that later passes avoid per-row conversion."""
    while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
        hashes, labels, *words = (
            col.to_numpy() for col in pa.concat_batches(block_batches).columns
        )
        block = {"lots": hashes, "labels": labels, "bins": np.column_stack(words)}
        yield pa.record_batch(
            {name: [values.tobytes()] for name, values in block.items()}
        )


def _count(
    questions: SplitCandidates,
    wanted: Sequence[tuple[Tree, np.ndarray, Sequence[tuple[np.uint64, np.ndarray]]]],
    node_count: int,
    sheet_nodes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(node_count * questions.bin_count, complex)
    for block in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        hashes = np.frombuffer(block["lots"], np.uint64)
        row_stats = 1 + 1j * np.frombuffer(block["labels"], float)
        bins = np.frombuffer(block["bins"], questions.bin_type).reshape(len(hashes), -1)
        decisions = questions.answers_of_bins(bins.T.copy())
        # Gathering rows is faster when their width is a multiple of 16.
        padded = np.pad(bins, [(0, 0), (0, -bins.shape[1] % 16)])
        for tree, is_open, samples in wanted:
            leaves, leaf_indices = tree.descend(decisions, len(hashes))
            open_rows = np.flatnonzero(_take_unchecked(is_open[leaves], leaf_indices))
            open_hashes = _take_unchecked(hashes, open_rows)
            for multiplier, offsets in samples:
                weights = poisson_counts(open_hashes * multiplier)
                sampled = np.flatnonzero(weights > 0)
                rows = _take_unchecked(open_rows, sampled)
                row_offsets = _take_unchecked(
                    offsets[leaves], _take_unchecked(leaf_indices, rows)
                )
                weighted = _take_unchecked(row_stats, rows) * _take_unchecked(
                    weights, sampled
                )
                for bin_ids, first_bin in zip(
                    _take_unchecked(padded, rows).T, questions.first_bins
                ):
                    np.add.at(sums[first_bin:], row_offsets + bin_ids, weighted)
    size = sheet_nodes * questions.bin_count
    for chunk_id, start in enumerate(range(0, len(sums), size)):
        yield pa.record_batch(
            {"sheet": [chunk_id], "sums": [sums[start : start + size].tobytes()]}
        )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select rows by index without the overhead of bounds checking."""
    return values.take(indices, axis=0, mode="clip")


def _add_parts(parts: pa.Table) -> pa.Table:
    sorted_indices = np.argsort(parts["part"].to_numpy())
    total = sum(
        np.frombuffer(parts["sums"][row].as_py(), complex) for row in sorted_indices
    )
    return pa.table({"sheet": parts["sheet"][:1], "sums": [total.tobytes()]})

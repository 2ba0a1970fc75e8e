"""Sort-based exact deduplication. Full texts are compared, so hash collisions are harmless."""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.io.tables import checkpoint_table
from hearthline.llm.rows import filter_by_decisions, checkpoint_with_batch_limit
from hearthline.llm.text import ascii_lower, row_key, text_or_empty
from hearthline.operators.lookup import broadcast_if_fits

_ID_ORDERS = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}
_SPLITTER_BYTES = 16


def find_copies(
    docs: DataFrame,
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Group documents with identical normalised text, and choose one to keep per group.

    The normalised bytes are range-partitioned on sampled boundaries, Spark's external sort makes
    equal texts adjacent, and adjacent rows are compared in full. The partition key is a text
    prefix, a hash of the full text and an id, so boundaries stay small and a very large group can
    be split across partitions.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    of the normalised text, and ``row_key``. ``keep`` is ``"smallest"`` or ``"largest"``; null ids
    sort last either way. Null text is treated as empty. Duplicate input rows are counted
    separately, and exactly one row per group is ``kept``.
    """
    if keep not in _ID_ORDERS:
        raise ValueError(f"keep must be one of {', '.join(_ID_ORDERS)}, not {keep!r}")
    id_order = _ID_ORDERS[keep]("doc_id")
    content = normalise(text_or_empty()).cast("binary")
    sorted_docs = (
        docs.select("doc_id", row_key(docs).alias("row_key"), content.alias("content"))
        .withColumn("opening", F.substring("content", 1, _SPLITTER_BYTES))
        .withColumn("hash", F.xxhash64("content"))
        .repartitionByRange("opening", "hash", id_order)
        .sortWithinPartitions("opening", "hash", "content", id_order)
        .withColumn("place", F.monotonically_increasing_id())
    )
    dtypes = dict(sorted_docs.dtypes)
    schema = (
        f"doc_id {dtypes['doc_id']}, row_key {dtypes['row_key']}, place long, run long, "
        f"run_id {dtypes['doc_id']}, run_size long, text_sha256 string, edge_content binary"
    )
    runs = checkpoint_with_batch_limit(
        sorted_docs.mapInArrow(_mark_duplicate_runs, schema)
    )
    return runs.join(
        broadcast_if_fits(_merge_boundary_runs(runs)), "run", "left"
    ).select(
        "doc_id",
        F.coalesce("group_id", "run_id").alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("place") == F.coalesce("group", "run")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return the rows that :func:`find_copies` keeps, unchanged. Duplicate rows appear once."""
    return filter_by_decisions(docs, row_key(docs), find_copies(docs, keep), once=True)


def _mark_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Annotate each row with the first row and size of its run of duplicates within the batch.

    A run that may span batches keeps its text on its first row for :func:`_merge_boundary_runs`.
    """
    for batch in filter(len, batches):
        content, hashes = batch["content"], batch["hash"].to_numpy()
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate([[True], content_changed])
        run_starts, run_indices = (
            np.flatnonzero(is_run_start),
            np.cumsum(is_run_start) - 1,
        )
        digests = [
            hashlib.sha256(content[start].as_buffer()).hexdigest()
            for start in run_starts
        ]
        at_boundary = is_run_start & ((hashes == hashes[0]) | (hashes == hashes[-1]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "place": batch["place"],
                "run": batch["place"].take(run_starts[run_indices]),
                "run_id": batch["doc_id"].take(run_starts[run_indices]),
                "run_size": np.bincount(run_indices)[run_indices],
                "text_sha256": pa.array(digests).take(run_indices),
                "edge_content": content.take(
                    pa.array(np.arange(len(batch)), mask=~at_boundary)
                ),
            }
        )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge runs split across batch or partition boundaries by comparing their full texts."""
    boundary_runs = runs.where(F.col("edge_content").isNotNull())
    groups = boundary_runs.groupBy("edge_content").agg(
        F.min("run").alias("group"),
        F.min_by("run_id", "run").alias("group_id"),
        F.sum("run_size").alias("group_size"),
    )
    members = boundary_runs.select("run", "edge_content")
    return checkpoint_table(members.join(groups, "edge_content").drop("edge_content"))

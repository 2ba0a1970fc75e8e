"""Cross-document line deduplication, backed by an index that supports inserts and deletes.

A line's key is the first 128 bits of its SHA-256, after trimming whitespace and lowercasing ASCII
letters. A key is *common* once it appears in enough documents. Its lines are then kept only in the
document with the largest id, its *owner*.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.io.paths import require_committed
from hearthline.io.tables import checkpoint_table, create_local_dataframe
from hearthline.llm.cuckoo import CuckooFilter
from hearthline.llm.text import (
    WHITESPACE,
    ascii_lower,
    array_indices,
    row_key,
    text_or_empty,
)
from hearthline.operators.layout import repartition_small_input
from hearthline.operators.lookup import (
    broadcast_if_fits,
    fits_broadcast,
    skew_safe_join,
)

_TABLES = ("references", "counts", "filters")
_SETTINGS = "min_chars int, min_docs int, shards int"
_DOCS_PER_SHARD = 250_000
_MIN_SHARDS = 64
_PROBES_PER_TASK = 1_000_000


def drop_common_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Index a corpus and remove its common lines. See :meth:`LineIndex.clean` for the output."""
    shards = max(_MIN_SHARDS, docs.count() // _DOCS_PER_SHARD)
    index = LineIndex.empty(docs.sparkSession, min_chars, min_docs, shards)
    lines = checkpoint_table(index.keyed_lines(docs))
    return index.insert_lines(lines).clean(docs, lines)


@dataclass(frozen=True)
class LineIndex:
    """Incremental index of the common lines in a corpus. Each update returns a new index.

    ``references`` maps each ``key`` to every ``doc_id`` containing it, and ``counts`` stores each
    key's exact ``n_docs`` and ``owner``. ``filters`` stores a cuckoo ``filter`` of common keys per
    ``shard``. It is only a prefilter, ruling out most lines without a lookup in the counts.

    An update writes only the affected rows and filters. Deleting documents gives the same index as
    never inserting them. Ids are integers. Rows with the same id, including null, count as one
    document, so inserts are idempotent. To replace a text, delete its id first. After many
    updates, use :meth:`save` and :meth:`load` to compact the index into three plain tables.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int
    min_docs: int
    shards: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_chars: int = 20,
        min_docs: int = 3,
        shards: int = _MIN_SHARDS,
    ) -> "LineIndex":
        """Create an empty index. Use about one shard per million expected common lines."""
        if min_docs < 1 or shards < 1:
            raise ValueError("min_docs and shards must be positive")
        references = create_local_dataframe(spark, [], "key binary, doc_id long")
        counts = create_local_dataframe(
            spark, [], "key binary, n_docs long, owner long"
        )
        filters = create_local_dataframe(spark, [], "shard int, filter binary")
        return cls(references, counts, filters, min_chars, min_docs, shards)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load an index written by :meth:`save`. Raises ``FileNotFoundError`` if incomplete."""
        settings = spark.read.parquet(
            require_committed(spark, f"{folder}/settings")
        ).first()
        return cls(
            *[spark.read.parquet(f"{folder}/{name}") for name in _TABLES], *settings
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder, so that the previous version stays usable."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        values = [(self.min_chars, self.min_docs, self.shards)]
        create_local_dataframe(
            self.counts.sparkSession, values, _SETTINGS
        ).write.parquet(f"{folder}/settings")

    def keyed_lines(self, docs: DataFrame) -> DataFrame:
        """Return the ``key`` and ``line`` number of lines of at least ``min_chars`` code points."""
        texts = repartition_small_input(
            docs.select("doc_id", row_key(docs).alias("row_key"), "text"), "row_key"
        )
        exploded = F.posexplode(F.split(text_or_empty(), "\n")).alias("line", "content")
        lines = texts.select(F.col("doc_id").cast("long"), "row_key", exploded)
        stripped = F.btrim("content", F.lit(WHITESPACE))
        key = F.unhex(F.substring(F.sha2(ascii_lower(stripped), 256), 1, 32))
        eligible_lines = lines.where(F.length(stripped) >= self.min_chars)
        return eligible_lines.select("doc_id", "row_key", "line", key.alias("key"))

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index with these documents added."""
        return self.insert_lines(checkpoint_table(self.keyed_lines(docs)))

    def insert_lines(self, lines: DataFrame) -> "LineIndex":
        """Like :meth:`insert`, but takes the materialized output of :meth:`keyed_lines`."""
        incoming = lines.select(F.struct("key", "doc_id").alias("pair")).distinct()
        references, counts = self.references, self.counts
        # Broadcast the keys of a small batch so the index is scanned without a shuffle.
        if fits_broadcast(keys := lines.select("key")):
            references = references.join(F.broadcast(keys), "key", "left_semi")
            counts = counts.join(F.broadcast(keys), "key", "left_semi")
        existing = references.select(F.struct("key", "doc_id").alias("pair"))
        new_refs = checkpoint_table(
            incoming.join(existing, "pair", "left_anti").select("pair.*")
        )
        deltas = new_refs.groupBy("key").agg(
            F.count("*").alias("gain"), F.max("doc_id").alias("last")
        )
        previous_count = F.coalesce("n_docs", F.lit(0))
        changes = deltas.join(counts, "key", "left").select(
            "key",
            (previous_count + F.col("gain")).alias("n_docs"),
            F.greatest("owner", "last").alias("owner"),
            previous_count.alias("before"),
        )
        return self._changed(self.references.union(new_refs), checkpoint_table(changes))

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Return a new index without these ``doc_id`` values. Unknown ids are ignored."""
        ids = broadcast_if_fits(
            checkpoint_table(doc_ids.select(F.col("doc_id").alias("gone")).distinct())
        )
        id_matches = F.col("doc_id").eqNullSafe(F.col("gone"))
        remaining_refs = self.references.join(ids, id_matches, "left_anti")
        deleted_by_key = self.references.join(ids, id_matches, "left_semi").groupBy(
            "key"
        )
        deltas = deleted_by_key.agg(
            F.count("*").alias("loss"), F.max("doc_id").alias("last")
        )
        affected = checkpoint_table(
            self.counts.join(broadcast_if_fits(checkpoint_table(deltas)), "key")
        )
        owner_deleted = F.col("last").eqNullSafe(F.col("owner"))
        candidates = skew_safe_join(
            remaining_refs, affected.where(owner_deleted).select("key"), "key", "doc_id"
        )
        new_owners = candidates.groupBy("key").agg(F.max("doc_id").alias("heir"))
        changes = affected.join(new_owners, "key", "left").select(
            "key",
            (F.col("n_docs") - F.col("loss")).alias("n_docs"),
            F.when(owner_deleted, F.col("heir"))
            .otherwise(F.col("owner"))
            .alias("owner"),
            affected["n_docs"].alias("before"),
        )
        return self._changed(remaining_refs, checkpoint_table(changes))

    def clean(self, docs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
        """Drop lines with a common key from every document except the key's owner.

        Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_lines``
        and the zero-based indices of ``dropped_lines``. Null or empty text is one empty line. A
        null id owns a key only if no other document contains it. Duplicate rows get the same
        result. Pass ``lines`` to reuse the documents' materialized :meth:`keyed_lines`.
        """
        lines = checkpoint_table(self.keyed_lines(docs)) if lines is None else lines
        candidates = checkpoint_table(self._suspects(lines))
        common_lines = skew_safe_join(
            candidates, self._common().select("key", "owner"), "key", "row_key"
        )
        duplicates = common_lines.where(~F.col("doc_id").eqNullSafe(F.col("owner")))
        lines_to_drop = duplicates.groupBy("row_key").agg(
            F.sort_array(F.collect_set("line")).alias("drop")
        )
        texts = docs.select("doc_id", row_key(docs).alias("row_key"), "text")
        annotated = texts.join(
            broadcast_if_fits(checkpoint_table(lines_to_drop)), "row_key", "left"
        ).select(
            "doc_id",
            F.split(text_or_empty(), "\n").alias("lines"),
            F.coalesce("drop", F.array()).alias("dropped_lines"),
        )
        retained_indices = F.array_except(
            array_indices(F.col("lines")), "dropped_lines"
        )
        text = F.concat_ws(
            "\n", F.transform(retained_indices, lambda i: F.get("lines", i))
        )
        n_lines = F.size("lines").cast("long").alias("n_lines")
        return annotated.select("doc_id", text.alias("text"), n_lines, "dropped_lines")

    def _common(self) -> DataFrame:
        return self.counts.where(F.col("n_docs") >= self.min_docs)

    def _address(self) -> list[Column]:
        """Return two independent hashes of a key: its ``shard`` and its ``hash`` in that filter."""
        shard = F.pmod(F.hash(F.lit("shard"), "key"), F.lit(self.shards))
        return [shard.alias("shard"), F.xxhash64("key").alias("hash")]

    def _changed(self, references: DataFrame, changes: DataFrame) -> "LineIndex":
        """Apply count changes, adding or removing filter keys that cross ``min_docs``."""
        upserts = changes.where(F.col("n_docs") > 0).drop("before")
        changed_keys = broadcast_if_fits(changes.select("key"))
        counts = self.counts.join(changed_keys, "key", "left_anti").union(upserts)
        index = replace(self, references=references, counts=counts)
        is_common = F.col("n_docs") >= self.min_docs
        transitions = changes.where(is_common != (F.col("before") >= self.min_docs))
        edits = transitions.select(*self._address(), is_common.alias("enters"))
        updated = _update_filters(edits, self.filters)
        overflowed = updated.where(F.col("filter").isNull())
        if not overflowed.isEmpty():
            rebuild_keys = index._common().select(
                *self._address(), F.lit(True).alias("enters")
            )
            rebuild_keys = rebuild_keys.join(overflowed, "shard", "left_semi")
            updated = updated.dropna().union(
                _update_filters(rebuild_keys, updated.limit(0))
            )
        return replace(
            index,
            filters=self.filters.join(updated, "shard", "left_anti").union(updated),
        )

    def _suspects(self, lines: DataFrame) -> DataFrame:
        """Return lines that may be common. Broadcast small filters; otherwise shuffle the keys."""
        hashed_lines = lines.select("*", *self._address())
        if fits_broadcast(self.filters):
            filters = lines.sparkSession.sparkContext.broadcast(
                dict(self.filters.collect())
            )
            return hashed_lines.mapInArrow(
                partial(_probe_all_shards, filters), lines.schema
            )
        # Probe each distinct key once, so very frequent lines do not cause skew.
        n_slices = max(1, math.ceil(lines.count() / self.shards / _PROBES_PER_TASK))
        keys = lines.select("key").distinct().select("key", *self._address())
        keys = keys.withColumn("slice", F.pmod("hash", F.lit(n_slices)).cast("int"))
        slice_ids = F.sequence(F.lit(0), F.lit(n_slices - 1))
        replicas = self.filters.withColumn("slice", F.explode(slice_ids))
        cogrouped = keys.groupBy("shard", "slice").cogroup(
            replicas.groupBy("shard", "slice")
        )
        return skew_safe_join(
            lines,
            checkpoint_table(cogrouped.applyInArrow(_probe_shard, "key binary")),
            "key",
            "row_key",
        )


def _update_filters(edits: DataFrame, filters: DataFrame) -> DataFrame:
    cogrouped = edits.groupBy("shard").cogroup(filters.groupBy("shard"))
    return checkpoint_table(
        cogrouped.applyInArrow(_update_shard_filter, "shard int, filter binary")
    )


def _update_shard_filter(edits: pa.Table, stored: pa.Table) -> pa.Table:
    """Return a shard's updated filter: no row if there are no edits, or null on overflow."""
    if not len(edits):
        return stored.slice(0, 0)
    hashes = edits["hash"].to_numpy()
    is_insert = edits["enters"].to_numpy()
    to_add = sorted(hashes[is_insert].tolist())
    to_remove = hashes[~is_insert].tolist()
    if len(stored):
        cuckoo = CuckooFilter(stored["filter"][0].as_py())
        succeeded = all(map(cuckoo.remove, to_remove)) and all(map(cuckoo.add, to_add))
    else:
        cuckoo, succeeded = CuckooFilter.of(to_add), True
    serialized = pa.array([bytes(cuckoo) if succeeded else None], pa.binary())
    return pa.table({"shard": edits["shard"][:1], "filter": serialized})


def _probe_all_shards(
    stored: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filters = {
        shard: CuckooFilter(serialized) for shard, serialized in stored.value.items()
    }
    for batch in batches:
        shards = batch["shard"].to_numpy()
        hashes = batch["hash"].to_numpy()
        is_candidate = np.zeros(len(batch), bool)
        for shard in filters.keys() & np.unique(shards).tolist():
            shard_mask = shards == shard
            is_candidate[shard_mask] = filters[shard].may_contain(hashes[shard_mask])
        yield batch.filter(is_candidate).drop_columns(["shard", "hash"])


def _probe_shard(keys: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(stored) or not len(keys):
        return keys.select(["key"]).slice(0, 0)
    cuckoo = CuckooFilter(stored["filter"][0].as_py())
    return keys.filter(cuckoo.may_contain(keys["hash"].to_numpy())).select(["key"])

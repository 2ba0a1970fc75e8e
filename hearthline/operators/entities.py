"""Apply NumPy functions to per-entity monthly series, in batches of many entities."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class EntityBlock(NamedTuple):
    """All rows for a batch of entities, sorted by date within each entity."""

    keys: pa.Table
    values: np.ndarray
    starts: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """Row count per entity."""
        return np.diff(self.starts, append=len(self.values))


def map_entities(
    df: DataFrame,
    entity_col: str,
    value_exprs: Sequence[str],
    func: Callable[[Iterator[EntityBlock]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's blocks of (entity, date) keys and SQL ``value_exprs``.

    Expects one row per entity and month, so the date range bounds each entity's row count. Call
    and conversion overhead is incurred per batch, rather than per entity as in ``applyInPandas``.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(_iter_entity_blocks(batches))

    partitioned = df.repartition(entity_col).sortWithinPartitions(entity_col, "date")
    columns = [f"double({expr}) AS value_{i}" for i, expr in enumerate(value_exprs)]
    return partitioned.selectExpr(entity_col, "date", *columns).mapInArrow(
        process_partition, schema
    )


def _iter_entity_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[EntityBlock]:
    """Align batches to entity boundaries, buffering the last entity until it is complete."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        ids = table.column(0).to_numpy()
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        if len(starts) > 1:
            yield _block(table.slice(0, starts[-1]), starts[:-1])
        buffered = table.slice(starts[-1]).to_batches()
    if buffered:
        yield _block(pa.Table.from_batches(buffered), np.zeros(1, dtype=int))


def _block(table: pa.Table, starts: np.ndarray) -> EntityBlock:
    values = np.column_stack([column.to_numpy() for column in table.columns[2:]])
    return EntityBlock(table.select([0, 1]), values, starts)

"""Test that Arrow batches stay within a few megabytes, however many long documents a task has."""

import pyarrow as pa
import pytest

from hearthline.llm import queries
from hearthline.llm.exact_dedup import find_copies
from hearthline.llm.packing import pack_chunks
from hearthline.llm.simhash import find_near_copies


def pack(docs):
    return pack_chunks(queries.build_checksummed_chunks(docs), queries.SEQUENCE_LENGTH)


@pytest.mark.parametrize("operator", [find_copies, find_near_copies, pack])
def test_arrow_batches_respect_byte_limit(spark, configure, monkeypatch, operator):
    configure("spark.sql.shuffle.partitions", 1)
    docs = spark.range(0, 300, 1, 1).selectExpr(
        "id AS doc_id", "repeat('house ', 7000) AS text"
    )
    limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_limit = spark.conf.get(limit_key)
    map_in_arrow = type(docs).mapInArrow

    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > 8 << 20:
            raise MemoryError(f"A batch has {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", checked_map_in_arrow)
    assert operator(docs).select("doc_id").distinct().count() == 300
    assert spark.conf.get(limit_key) == original_limit

"""Test that row indexes follow the global sort order when data spans multiple partitions."""

from pyspark.sql import functions as F

from hearthline.llm.rows import with_row_index
from tests.support import collect_sorted_rows


def test_row_indexes_are_contiguous_across_partitions(spark, as_if_large):
    df = spark.range(200).withColumn("side", (F.col("id") >= 190).cast("int"))
    indexed_df = with_row_index(df, [F.desc("id")], "place", within=["side"])
    expected = [(n, int(n >= 190), (199 if n >= 190 else 189) - n) for n in range(200)]
    assert collect_sorted_rows(indexed_df) == expected

"""Test lookup join correctness, key skew handling and broadcast size checks."""

from pyspark.sql import functions as F

from hearthline.io.tables import create_local_dataframe
from hearthline.operators import lookup
from hearthline.operators.lookup import fits_broadcast, skew_safe_join
from tests.support import collect_sorted_rows


def test_hot_key_is_spread_across_partitions(spark, configure, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_UNPACKED_BYTES", 0)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(4000).selectExpr("id", "if(id < 3600, 0, id) AS key")
    lookup_df = create_local_dataframe(
        spark, [(0, "hot"), (3999, "rare")], "key long, value string"
    )
    joined = skew_safe_join(skewed_df, lookup_df, "key", "id", "left")
    assert collect_sorted_rows(joined.groupBy("value").count()) == [
        (None, 399),
        ("hot", 3600),
        ("rare", 1),
    ]
    partition_counts = joined.groupBy(F.spark_partition_id()).agg(
        F.count("value").alias("n")
    )
    assert max(row.n for row in partition_counts.collect()) < 600


def test_fits_broadcast_uses_data_size_not_row_count(spark):
    wide_df = spark.range(10).select(
        F.struct(F.array(F.repeat(F.lit("x"), 1 << 20))).alias("nested")
    )
    assert not fits_broadcast(wide_df)
    assert fits_broadcast(wide_df.limit(2))
    assert not fits_broadcast(spark.range(1 << 20))

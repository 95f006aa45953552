"""Tests that tables are not broadcast when compression or explode makes Spark underestimate their size."""

from pyspark.sql import functions as F

from millwright.operators.joins import lookup_join
from millwright.sources.storage import materialize, stage_table


def has_broadcast_exchange(df, capsys) -> bool:
    df.explain()
    return "BroadcastExchange" in capsys.readouterr().out


def test_lookup_is_broadcast_only_if_uncompressed_size_is_small(spark, capsys):
    df = spark.range(100).withColumn("key", F.col("id") % 7)
    lookup_df = stage_table(
        spark.range(2000).selectExpr("id AS key", "repeat('a', 20000) AS text"), "texts"
    )
    assert has_broadcast_exchange(
        lookup_join(df, lookup_df.select("key"), "key", ["id"]), capsys
    )
    joined_df = lookup_join(df, lookup_df, "key", ["id"])
    assert not has_broadcast_exchange(joined_df, capsys) and joined_df.count() == 100


def test_exploded_rows_are_not_broadcast_in_join_with_large_lookup(spark, capsys):
    exploded_df = materialize(
        spark.range(10).withColumn(
            "key", F.explode(F.sequence(F.col("id"), F.lit(5000)))
        )
    )
    lookup_df = spark.range(10**7).withColumnRenamed("id", "key")
    assert not has_broadcast_exchange(
        lookup_join(exploded_df, lookup_df, "key", ["id"]), capsys
    )

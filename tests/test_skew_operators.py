"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millwright.operators.joins import as_of_join, lookup_join, tiled_join
from millwright.operators.quantiles import describe_counts, value_counts
from millwright.operators.running import running_aggregates, with_range_bucket
from millwright.session import create_small_dataframe
from tests.support import assert_same_rows, index_by_key

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and 10% have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 5 != 0, F.col("id") % 701)
    return spark.range(ROW_COUNT).select("id", key.alias("key"))


@pytest.fixture
def all_partitions(spark):
    """Disable AQE so that coalescing small partitions does not hide their size distribution."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def max_partition_fraction(df) -> float:
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_running_totals_match_standard_window(skewed, all_partitions):
    value = F.when(F.col("id") > 900, F.col("id") % 7)
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "id", F.sum(value).over(window.orderBy("id")), F.sum(value).over(window)
    )
    actual_df = running_aggregates(
        with_range_bucket(skewed, F.col("id")), ["key"], ["id"], {"total": value}
    )
    assert_same_rows(
        actual_df.select("id", "total", "total_overall").collect(),
        expected_df.collect(),
    )
    assert max_partition_fraction(actual_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    joined_df = lookup_join(skewed, lookup_df, "key", ["id"], how)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, no_broadcast, all_partitions
):
    lookup_df = spark.range(701).withColumnRenamed("id", "key")
    assert max_partition_fraction(skewed.join(lookup_df, "key")) > 0.5
    assert max_partition_fraction(lookup_join(skewed, lookup_df, "key", ["id"])) < 0.3


def test_tiled_join_matches_standard_join_and_balances_partitions(skewed):
    left_df = skewed.filter("id < 900")
    right_df = skewed.selectExpr("id AS other", "IF(id < 200, key, -1) AS key")
    joined_df = tiled_join(left_df, right_df, ["key"], "id", "other", tile_rows=25)
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_as_of_join_selects_latest_event_at_or_before_each_row(spark):
    rng = np.random.default_rng(3)
    rows, events = (
        [
            (row_id, int(rng.choice([0, 0, 0, 1, 2])), int(rng.integers(80)))
            for row_id in range(count)
        ]
        for count in (300, 90)
    )
    joined_df = as_of_join(
        create_small_dataframe(spark, rows, "id long, key long, asked long"),
        create_small_dataframe(spark, events, "event_id long, key long, happened long"),
        "key",
        "asked",
        ["happened", "event_id"],
        "event",
    )
    expected = [
        (
            row_id,
            max(
                (
                    (ts, event_id)
                    for event_id, event_key, ts in events
                    if event_key == key and ts <= as_of_ts
                ),
                default=None,
            ),
        )
        for row_id, key, as_of_ts in rows
    ]
    assert_same_rows(joined_df.select("id", "event").collect(), expected)


def test_quantiles_and_moments_match_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {
        "spread": rng.normal(1e9, 1, 2001),
        "tied": rng.integers(0, 3, 500).astype(float),
        "constant": np.full(7, 0.1),
        "single": np.array([-2.5]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None, np.nan, np.inf]
    ]
    counts_df = value_counts(
        create_small_dataframe(spark, rows, "name string, value double"), ["name"]
    )
    stats = index_by_key(
        describe_counts(counts_df, ["name"], {"low": 0.0, "odd": 0.333, "high": 1.0}),
        "name",
    )
    for name, values in groups.items():
        row = stats[name]
        assert (row.value_count, row.missing_count) == (len(values), 3)
        assert [row.low, row.odd, row.high] == pytest.approx(
            np.quantile(values, [0, 0.333, 1]), rel=1e-14
        )
        assert row.squared_deviations == pytest.approx(values.var() * len(values))
    assert (stats["constant"].mean, stats["constant"].squared_deviations) == (0.1, 0.0)

"""Tests that training on large datasets limits the task count and the amount of data stored or collected."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from millwright.models.examples import TrainingSet, shard_count
from millwright.models.preparation import FeatureStatistics, Preparation


@pytest.fixture(scope="module")
def training(spark):
    preprocessor = Preparation(
        tuple(
            FeatureStatistics(name, fill_number=0.0, mean=0.0, scale=1.0)
            for name in "ab"
        )
    )
    df = spark.range(400, numPartitions=2).selectExpr(
        "id AS udi", "sin(id) AS a", "cos(3 * id) AS b"
    )
    extra_columns = {
        "label": F.expr("int(a + b > 0.5)"),
        "weight": F.lit(1.0),
        "monitor": F.col("udi") % 10 == 0,
    }
    return TrainingSet(
        preprocessor.with_inputs(df.withColumns(extra_columns)), 400, preprocessor
    )


def test_large_datasets_use_few_shards_of_bounded_size():
    assert [
        shard_count(row_count) for row_count in (0, 10**4, 10**5, 10**6, 10**7)
    ] == [1, 1, 8, 12, 24]
    assert all(
        400_000 < row_count / shard_count(row_count) <= 500_000
        for row_count in (10**7, 10**8, 10**10)
    )

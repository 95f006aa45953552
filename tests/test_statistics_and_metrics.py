"""Tests for splits, sketches and metrics with no SQL equivalent, plus closed-form cases for those that have one."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.operators.features import build_feature_table
from millwright.operators.ranking import approx_ranking_metrics, ranking_metrics
from millwright.operators.splitting import with_splits
from millwright.plans import deployed, deployed_sql
from millwright.session import create_small_dataframe
from tests.support import (
    assert_same_rows,
    index_by_key,
    data_dir,
    make_reading,
    run_sql,
    table,
)

SCORED_SCHEMA = "model string, label int, score double"


def test_splits_are_exactly_stratified_regardless_of_partitioning(spark):
    df = spark.range(1036).select(
        F.col("id").alias("udi"), (F.col("id") < 33).cast("int").alias("label")
    )
    split_rows = with_splits(df).collect()
    assert Counter((row.label, row.split) for row in split_rows) == {
        (0, "test"): 201,
        (0, "validation"): 160,
        (0, "train"): 642,
        (1, "test"): 7,
        (1, "validation"): 5,
        (1, "train"): 21,
    }
    assert Counter((row.label, row.split) for row in split_rows if row.monitor) == {
        (0, "train"): 80,
        (1, "train"): 3,
    }
    for label in (0, 1):
        for excluded_split in ("test", None):
            fold_sizes = Counter(
                row.fold
                for row in split_rows
                if row.label == label and row.split != excluded_split
            )
            assert (
                sorted(fold_sizes) == [0, 1, 2, 3, 4]
                and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
            )
    assert (
        abs(
            np.corrcoef(
                [(row.udi, row.split == "test") for row in split_rows], rowvar=False
            )[0, 1]
        )
        < 0.1
    )
    assert_same_rows(
        with_splits(df.repartition(3).sortWithinPartitions(F.desc("udi"))).collect(),
        split_rows,
    )


@pytest.mark.parametrize("leak", ["udi", "product_id", "HDF", "machine_failure"])
def test_rejects_ids_and_labels_as_features(spark, leak):
    with pytest.raises(ValueError, match=leak):
        build_feature_table(
            table(spark, "reading_history", [make_reading(1)]), ["torque_nm", leak]
        )


def test_ranking_metrics_treat_tied_scores_as_one_threshold(spark):
    rows = [
        ("m", 1, 0.9),
        ("m", 0, 0.8),
        ("m", 1, 0.0),
        ("m", 0, -0.0),
        ("m", 0, -1.0),
        ("healthy", 0, 0.5),
    ]
    expected = [
        ("m", 2, 3, (1 + 2 / 4) / 2, (3 + 1.5) / 6),
        ("healthy", 0, 1, None, None),
    ]
    assert_same_rows(
        ranking_metrics(
            create_small_dataframe(spark, rows, SCORED_SCHEMA), ["model"]
        ).collect(),
        expected,
    )


def test_approx_ranking_metrics_are_within_error_bounds(spark):
    input_dir = data_dir("sf0.1")
    estimates = index_by_key(
        deployed.approx_ranking_metrics(spark, input_dir), "model_id", "holdout"
    )
    _, exact_rows = run_sql(deployed_sql.RANKING_METRICS, input_dir)
    assert len(estimates) == len(exact_rows)
    for (
        model_id,
        holdout,
        positives,
        negatives,
        average_precision,
        roc_auc,
    ) in exact_rows:
        expected_metrics = (
            pytest.approx(average_precision, abs=0.01),
            pytest.approx(roc_auc, abs=0.005),
        )
        assert estimates[model_id, holdout][2:] == (
            positives,
            negatives,
            *expected_metrics,
        )


def test_approx_ranking_falls_back_to_exact_when_histogram_is_too_coarse(spark):
    min_scores = {"crowded": 1000, "fine": 0}
    rows = [
        (name, int(i >= 90), min_scores[name] + i * 1e-6)
        for name in min_scores
        for i in range(100)
    ]
    estimates_df = approx_ranking_metrics(
        create_small_dataframe(spark, rows, SCORED_SCHEMA), ["model"]
    )
    assert_same_rows(
        estimates_df.collect(),
        [("crowded", 10, 90, 1.0, 1.0), ("fine", 10, 90, 1.0, 1.0)],
    )

"""Tests for the neural classifier and autoencoder: gradients, sharded training, thresholds, persistence and scoring."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from millwright.plans import modelling
from tests.brute_force import average_precision, roc_auc
from tests.support import make_reading, table


def with_max_epochs(config, epochs):
    return replace(config, max_epochs=epochs)


@pytest.fixture
def requests(spark):
    outlier = {
        "air_temperature_k": 304.5,
        "rotational_speed_rpm": 1168,
        "torque_nm": 96.6,
        "tool_wear_min": 340,
    }
    rows = [
        make_reading(1, request_id=1),
        make_reading(1, request_id=2),
        make_reading(1, request_id=3, **outlier),
        {"request_id": 4},
    ]
    return table(spark, "scoring_requests", rows)


@pytest.mark.parametrize(
    ("query", "merit", "max_epochs", "patience"),
    [
        (modelling.neural_learning_curve, "validation_score", 300, 15),
        (modelling.autoencoder_learning_curve, "-validation_loss", 80, 12),
    ],
)
def test_learning_curves_end_at_early_stopping_or_max_epochs(
    spark, odd_dir, query, merit, max_epochs, patience
):
    curve_pdf = (
        query(spark, odd_dir)
        .withColumn("merit", F.expr(merit))
        .toPandas()
        .set_index("epoch")
    )
    best_epoch = curve_pdf.merit.idxmax()
    assert list(curve_pdf.index) == list(
        range(1, min(best_epoch + patience, max_epochs) + 1)
    )
    assert list(curve_pdf.index[curve_pdf.kept]) == [best_epoch]
    assert 0 <= curve_pdf.train_loss.iloc[-1] < curve_pdf.train_loss.iloc[0]

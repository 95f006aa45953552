"""Tests for preprocessing features by column type, for sparse encoding and model training."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from millwright.models.classical import Candidate, fit_classifier
from millwright.models.encoding import fit_encoding, load_encoding
from millwright.models.examples import build_training_sets
from millwright.models.preparation import MAX_CATEGORIES, fit_preparation
from millwright.session import create_small_dataframe
from tests.support import assert_same_rows

SCHEMA = "id long, colour string, size int, blank string, product_type string"


def test_saved_encoding_imputes_nulls_and_ignores_unseen_categories(spark, tmp_path):
    train_df = create_small_dataframe(
        spark, [(1, "red", 1, None, "X"), (2, "", 3, None, "X")], SCHEMA
    )
    fit_encoding(train_df, "id", str(tmp_path))
    test_df = create_small_dataframe(
        spark, [(7, None, None, "new", "M"), (8, "red", 5, None, None)], SCHEMA
    )
    expected = [
        (7, "size", None, 0, 0.0),
        (7, "colour", "", 1, 1.0),
        (8, "size", None, 0, 3.0),
    ]
    expected += [(8, "colour", "red", 2, 1.0), (8, "product_type", "X", 3, 1.0)]
    assert_same_rows(
        load_encoding(spark, str(tmp_path)).apply(test_df, "id").collect(), expected
    )


def test_classifier_trains_on_arbitrary_string_feature(spark):
    df = spark.range(90).selectExpr(
        "id udi", "int(id % 3 = 1) label", "string(id % 3) shift", "id % 7 age"
    )
    (training_set,) = build_training_sets(df, ["shift", "age"], [F.lit(True)])
    assert list(training_set.preparation.encoded_columns) == [
        "z_age",
        "shift=0",
        "shift=1",
        "shift=2",
    ]
    assert (
        fit_classifier(Candidate("decision_tree"), training_set)
        .score(df)
        .where("round(score) != label")
        .isEmpty()
    )


def test_dense_encoding_rejects_high_cardinality_features(spark):
    with pytest.raises(ValueError, match="serial has more than"):
        fit_preparation(
            spark.range(MAX_CATEGORIES + 1).selectExpr("string(id) AS serial"),
            ["serial"],
        )

"""Logistic regression, decision tree, random forest and gradient boosting models trained with Spark ML.

The random forest is trained as a regressor on the 0/1 label. Variance then selects the same splits as Gini
impurity, and a leaf's mean is its failure probability. Spark ML's random forest classifier would merge leaves that
predict the same class, which coarsens the probabilities, and would serialise the whole model with every scoring task.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Params
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.models.examples import TrainingSet
from millwright.models.preparation import Preparation
from millwright.operators.splitting import SEED

# Minimum information gain, so that floating-point error in the weight sums cannot split a pure node.
MIN_GAIN = 1e-12

# Maximum tree depth supported by Spark ML.
_MAX_TREE_DEPTH = 30
# During training, Spark ML stores one bootstrap count per row and tree. Above this limit, the forest is
# trained as a sequence of smaller subforests, each on all rows.
_MAX_BOOTSTRAP_COUNTS = 200_000_000
_MIN_SUBFOREST_TREES = 20
_FEATURE_SUBSET_STRATEGIES = {"sqrt": math.sqrt, "log2": math.log2, "all": float}
# Declaring the classes saves Spark ML a pass over the data, and yields two probabilities even if one class is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_WORKING_COLUMNS = {
    "featuresCol": "_features",
    "rawPredictionCol": "_margin",
    "probabilityCol": "_probability",
    "predictionCol": "_prediction",
}


@dataclass(frozen=True)
class Candidate:
    """A classifier type and its hyperparameter overrides, exactly as used for training."""

    model: str
    settings: dict[str, Any] = field(default_factory=dict)
    balanced: bool = True

    @classmethod
    def nearest_to(
        cls, model: str, requested_settings: Mapping[str, Any], balanced: bool = True
    ) -> "Candidate":
        """Create a candidate, approximating the two hyperparameters that Spark ML does not support.

        A ``depth`` of None (unlimited) becomes the maximum supported depth. ``smallest_split`` becomes a minimum
        leaf size of at least half its value, which prevents smaller nodes from being split.
        """
        settings = dict(requested_settings)
        if settings.get("depth", 0) is None:
            settings["depth"] = _MAX_TREE_DEPTH
        if min_split_size := settings.pop("smallest_split", None):
            settings["smallest_leaf"] = max(
                settings.get("smallest_leaf", 1), math.ceil(min_split_size / 2)
            )
        return cls(model, settings, balanced)

    def describe(self) -> str:
        """Return the hyperparameters as JSON."""
        return json.dumps(self.settings)

    def estimator(self, training: TrainingSet) -> Estimator:
        """Build the Spark ML estimator with these hyperparameters."""
        return _set_working_columns(
            _ESTIMATORS[self.model](training, **self.settings)
        ).setWeightCol("weight")


@dataclass(frozen=True)
class ClassicalModel:
    """A fitted Spark ML classifier and its feature preprocessing."""

    preparation: Preparation
    fitted: Model

    def score(self, df: DataFrame) -> DataFrame:
        """Add the failure probability as ``score``."""
        features_df = self.preparation.with_inputs(df).withColumn(
            "_features", array_to_vector(F.col("inputs"))
        )
        probability = (
            F.col("_prediction")
            if self._is_forest
            else vector_to_array(F.col("_probability"))[1]
        )
        # Clip to [0, 1], since floating-point error can push a leaf value slightly out of range.
        score = F.least(F.greatest(probability, F.lit(0.0)), F.lit(1.0))
        passthrough_columns = [name for name in df.columns if name != "score"]
        return self.fitted.transform(features_df).select(
            *passthrough_columns, score.alias("score")
        )

    def first_trees(self, num_trees: int) -> "ClassicalModel":
        """Return the forest or boosted ensemble truncated to its first ``num_trees`` trees."""
        ensemble = self.fitted._java_obj
        ml = SparkSession.active()._jvm.org.apache.spark.ml
        uid = ensemble.uid()
        trees = ensemble.trees()[:num_trees]
        num_features = ensemble.numFeatures()
        if self._is_forest:
            truncated = _assemble_forest(trees, self.fitted)
        else:
            weights = ensemble.treeWeights()[:num_trees]
            truncated = GBTClassificationModel(
                ml.classification.GBTClassificationModel(
                    uid, trees, weights, num_features
                )
            )
        return replace(self, fitted=_set_working_columns(truncated))

    @property
    def _is_forest(self) -> bool:
        return isinstance(self.fitted, RandomForestRegressionModel)


def fit_classifier(candidate: Candidate, training: TrainingSet) -> ClassicalModel:
    """Fit one candidate on one training set."""
    train_df = training.rows.select(
        array_to_vector(F.col("inputs")).alias("_features"),
        F.col("label").alias("label", metadata=_BINARY_LABEL_METADATA),
        F.col("weight") if candidate.balanced else F.lit(1.0).alias("weight"),
    )
    estimator = candidate.estimator(training)
    if isinstance(estimator, RandomForestRegressor):
        return ClassicalModel(
            training.preparation, _fit_in_subforests(estimator, train_df, training.size)
        )
    return ClassicalModel(training.preparation, estimator.fit(train_df))


def _fit_in_subforests(
    forest: RandomForestRegressor, train_df: DataFrame, num_rows: int
) -> Model:
    """Fit separately seeded subforests and merge them, which is valid because the trees are independent."""
    num_trees = forest.getNumTrees()
    num_subforests = math.ceil(
        num_trees / max(_MIN_SUBFOREST_TREES, _MAX_BOOTSTRAP_COUNTS // num_rows)
    )
    if num_subforests == 1:
        return forest.fit(train_df)
    # Spark ML adds the partition index to the seed, so space the seeds far enough apart to avoid shared random draws.
    subforests = [
        forest.fit(
            train_df,
            {
                forest.numTrees: len(range(i, num_trees, num_subforests)),
                forest.seed: SEED + (i << 32),
            },
        )
        for i in range(num_subforests)
    ]
    return _set_working_columns(
        _assemble_forest(
            [tree for subforest in subforests for tree in subforest._java_obj.trees()],
            subforests[0],
        )
    )


def _assemble_forest(
    trees: Sequence[JavaObject], template: RandomForestRegressionModel
) -> RandomForestRegressionModel:
    sc = SparkSession.active().sparkContext
    regression = sc._jvm.org.apache.spark.ml.regression
    java_trees = sc._gateway.new_array(
        regression.DecisionTreeRegressionModel, len(trees)
    )
    for index, tree in enumerate(trees):
        java_trees[index] = tree
    forest = RandomForestRegressionModel(
        regression.RandomForestRegressionModel(
            template.uid, java_trees, template.numFeatures
        )
    )
    # Predictions are averaged using the numTrees param, not the actual number of trees.
    forest.set(forest.numTrees, len(trees))
    return forest


def _logistic_regression(
    training: TrainingSet, inverse_strength: float = 1.0
) -> Estimator:
    # Spark ML regularises the mean loss, whereas inverse_strength is defined for the summed loss.
    reg_param = 1 / (inverse_strength * training.size)
    return LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=2000, tol=1e-10
    )


def _decision_tree(
    _: TrainingSet, depth: int = 5, criterion: str = "gini", **sizes: int
) -> Estimator:
    # A deeper tree overfits: it isolates the rare failures in tiny leaves and gives unseen ones a probability of 0.
    return DecisionTreeClassifier(impurity=criterion, **_tree_settings(depth, **sizes))


def _random_forest(
    training: TrainingSet,
    trees: int = 100,
    depth: int = 10,
    inputs_per_split: str = "sqrt",
    bootstrap: bool = True,
    **sizes: int,
) -> Estimator:
    max_features = max(
        1,
        math.floor(
            _FEATURE_SUBSET_STRATEGIES[inputs_per_split](training.preparation.width)
        ),
    )
    # Leave cacheNodeIds off: it would store one id per row and tree at every level, and require checkpointing.
    tree_params = _tree_settings(depth, **sizes)
    return RandomForestRegressor(
        numTrees=trees,
        featureSubsetStrategy=str(max_features),
        bootstrap=bootstrap,
        **tree_params,
    )


def _gradient_boosting(
    _: TrainingSet,
    trees: int = 100,
    rate: float = 0.1,
    depth: int = 3,
    row_share: float = 1.0,
    **sizes: int,
) -> Estimator:
    return GBTClassifier(
        maxIter=trees,
        stepSize=rate,
        subsamplingRate=row_share,
        **_tree_settings(depth, **sizes),
    )


def _tree_settings(depth: int, smallest_leaf: int = 1) -> dict[str, int]:
    return {
        "maxDepth": depth,
        "minInstancesPerNode": smallest_leaf,
        "minInfoGain": MIN_GAIN,
        "seed": SEED,
    }


def _set_working_columns(stage: Params) -> Params:
    for param_name, column in _WORKING_COLUMNS.items():
        if stage.hasParam(param_name):
            stage.set(stage.getParam(param_name), column)
    return stage


_ESTIMATORS = {
    "logistic_regression": _logistic_regression,
    "decision_tree": _decision_tree,
    "random_forest": _random_forest,
    "gradient_boosting": _gradient_boosting,
}

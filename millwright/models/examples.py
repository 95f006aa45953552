"""Labelled examples, their split assignments and the training sets built from them."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.columns import ALL_FEATURES, TARGET
from millwright.models.preparation import Preparation, fit_preparations
from millwright.operators.features import build_feature_table
from millwright.operators.running import with_random_rank
from millwright.operators.splitting import FOLDS, SEED, balanced_weight, with_splits
from millwright.session import run_concurrently
from millwright.sources.storage import materialize

# Rows per shard (partition) for small datasets. Forest bootstraps are seeded per shard and networks are averaged across
# shards, so models depend on this value, never on the cluster. Raise it for billions of rows to limit the task count.
SHARD_ROWS = 12_500

_SHARDS_PER_STEP = 12
_SHARD_GROWTH = 40


@dataclass(frozen=True)
class TrainingSet:
    """Examples with preprocessed ``inputs`` and a class-balancing ``weight``, both fitted on these rows only."""

    rows: DataFrame
    size: int
    preparation: Preparation

    def __post_init__(self) -> None:
        if not self.size:
            raise ValueError(f"Too few rows have a {TARGET} of 0 or 1 to train on")

    def sample(self, max_rows: int) -> "TrainingSet":
        """Return a stratified sample of up to roughly ``max_rows`` rows, materialised for repeated fits.

        A seeded hash selects the same fraction of each class, rounded up. Preprocessing, weights and ``size`` are
        retained from the full training set, so that regularisation strength is comparable to a fit on all rows.
        """
        ranked_df = with_random_rank(
            self.rows.select("udi", "label", "weight", "inputs"),
            ["label"],
            "udi",
            F.lit(-SEED),
        )
        sampled_df = ranked_df.filter(
            F.col("rank") - 1 < F.col("rank_overall") * (max_rows / self.size)
        )
        return replace(
            self,
            rows=_materialize_shards(sampled_df, shard_count(min(self.size, max_rows))),
        )


@dataclass(frozen=True)
class CrossValidation:
    """Examples with one training set per held-out fold, plus the full training set in ``everything``."""

    examples: DataFrame
    folds: Sequence[TrainingSet]
    everything: TrainingSet

    def held_out(self, fold: int) -> DataFrame:
        """Return the validation examples for ``fold``."""
        return self.examples.filter(F.col("fold") == fold)


def prepare_examples(
    history_df: DataFrame,
    unlabelled_as_healthy: bool = False,
    features: Sequence[str] = ALL_FEATURES,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build the feature table with ``label``, ``split``, ``fold`` and ``monitor``, and materialise it for reuse."""
    features_df = build_feature_table(
        history_df, features, unlabelled_as_healthy
    ).withColumnRenamed(TARGET, "label")
    return _materialize_shards(
        with_splits(features_df), shard_count(features_df.count(), shard_rows)
    )


def shard_count(num_rows: int, shard_rows: int = SHARD_ROWS) -> int:
    """Return the number of shards to use for ``num_rows`` rows.

    Training makes hundreds of passes, each costing one task and one model-sized result per shard. Once there are 12
    shards, they therefore grow to 40 times ``shard_rows`` before another 12 are added.
    """
    uncapped_shards = max(1, math.ceil(num_rows / shard_rows))
    return min(
        uncapped_shards,
        _SHARDS_PER_STEP
        * math.ceil(uncapped_shards / (_SHARDS_PER_STEP * _SHARD_GROWTH)),
    )


def shards_of(examples_df: DataFrame) -> int:
    """Return the number of shards that ``prepare_examples`` created for these examples."""
    return examples_df.rdd.getNumPartitions()


def is_test_split() -> Column:
    """Return a predicate for test rows, which must be excluded when fitting preprocessing, models and thresholds."""
    return F.col("split") == "test"


def prepare_cross_validation(
    examples_df: DataFrame, features: Sequence[str]
) -> CrossValidation:
    """Build all cross-validation training sets in shared passes over ``examples_df``."""
    subsets = [F.col("fold") != fold for fold in range(FOLDS)]
    *folds, full_training_set = build_training_sets(
        examples_df, features, [*subsets, F.lit(True)]
    )
    return CrossValidation(examples_df, folds, full_training_set)


def build_training_sets(
    examples_df: DataFrame, features: Sequence[str], subsets: Sequence[Column]
) -> list[TrainingSet]:
    """Build one training set per filter condition in ``subsets``."""
    count_exprs = [
        F.count_if(subset & (F.col("label") == label))
        for subset in subsets
        for label in (0, 1)
    ]
    preparations, class_counts = run_concurrently(
        examples_df.sparkSession,
        [
            lambda: fit_preparations(examples_df, features, subsets),
            examples_df.agg(*count_exprs).first,
        ],
    )
    return [
        TrainingSet(
            preparation.with_inputs(examples_df.filter(subset)).withColumn(
                "weight", balanced_weight(negatives, positives)
            ),
            negatives + positives,
            preparation,
        )
        for subset, preparation, negatives, positives in zip(
            subsets, preparations, class_counts[::2], class_counts[1::2]
        )
    ]


def _materialize_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Repartition and sort by ``udi``, then materialise, so that sampling in a fit is independent of input order."""
    return materialize(df.repartition(num_shards, "udi").sortWithinPartitions("udi"))

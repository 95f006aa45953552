"""Imputation, standardisation and one-hot encoding of features, using statistics fitted on training rows only.

Spark ML's imputer uses approximate medians and its scaler uses the sample standard deviation. This module uses exact
medians and the population standard deviation, and fits all cross-validation folds together.
"""

import math
from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from millwright.columns import DERIVED_FEATURES, PRODUCT_TYPES, require_columns
from millwright.functions.numbers import finite
from millwright.operators.features import check_no_leakage, with_derived_features
from millwright.operators.quantiles import describe_counts
from millwright.session import run_concurrently, create_small_dataframe
from millwright.sources.storage import materialize

# Categorical features with predefined categories. All other categories are learned from the data.
DECLARED_CATEGORIES = {"product_type": tuple(sorted(PRODUCT_TYPES))}
# Model inputs are dense, so higher-cardinality features are rejected. The ``encoding`` module has no such limit.
MAX_CATEGORIES = 1000


@dataclass(frozen=True)
class FeatureStatistics:
    """Fitted statistics for one feature: ``fill_text`` and ``categories`` if categorical, the rest if numeric."""

    feature: str
    missing_count: int = 0
    fill_number: float | None = None
    fill_text: str | None = None
    mean: float | None = None
    scale: float | None = None
    categories: Sequence[str] | None = None

    @property
    def is_text(self) -> bool:
        """Whether the feature is categorical."""
        return self.categories is not None

    def prepared(self) -> Column:
        """Return the imputed feature column, standardised if numeric."""
        if self.is_text:
            return F.coalesce(self.feature, F.lit(self.fill_text))
        return (
            F.coalesce(finite(self.feature), F.lit(self.fill_number)) - self.mean
        ) / self.scale


@dataclass(frozen=True)
class Preparation:
    """Converts features to model inputs: standardised numeric features, then one-hot encoded categorical features."""

    statistics: tuple[FeatureStatistics, ...]

    @property
    def features(self) -> list[str]:
        """The feature names."""
        return [stats.feature for stats in self.statistics]

    @property
    def width(self) -> int:
        """The number of model inputs after encoding."""
        return sum(
            len(stats.categories) if stats.is_text else 1 for stats in self.statistics
        )

    @cached_property
    def encoded_columns(self) -> dict[str, Column]:
        """Model input expressions by name. They require all feature columns; unknown categories encode as all zeros."""
        scaled_columns = {
            f"z_{stats.feature}": stats.prepared()
            for stats in self.statistics
            if not stats.is_text
        }
        one_hot_columns = {
            f"{stats.feature}={category}": stats.prepared()
            .eqNullSafe(category)
            .cast("double")
            for stats in self.statistics
            for category in stats.categories or ()
        }
        return scaled_columns | one_hot_columns

    def complete(self, df: DataFrame) -> DataFrame:
        """Validate that the required feature columns exist, and compute any missing derived features."""
        require_columns(
            df,
            [name for name in self.features if name not in DERIVED_FEATURES],
            "Model input",
        )
        return (
            with_derived_features(df)
            if set(self.features) & set(DERIVED_FEATURES)
            else df
        )

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the encoded features as the array column ``inputs``."""
        return self.complete(df).withColumn(
            "inputs", F.array(*self.encoded_columns.values())
        )

    def to_records(self) -> list[dict]:
        """Return the statistics as JSON-serialisable records."""
        return [asdict(stats) for stats in self.statistics]

    @classmethod
    def from_records(
        cls, records: Sequence[dict], features: Sequence[str]
    ) -> "Preparation":
        """Restore saved statistics, in the order of ``features``."""
        by_feature = {record["feature"]: record for record in records}
        records_with_defaults = (
            {"categories": DECLARED_CATEGORIES.get(name)} | by_feature[name]
            for name in features
        )
        return cls(
            tuple(FeatureStatistics(**record) for record in records_with_defaults)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the statistics, excluding categories, as a DataFrame with one row per feature."""
        schema = "feature string, missing_count long, fill_number double, fill_text string, mean double, scale double"
        return create_small_dataframe(
            spark, [tuple(record.values())[:-1] for record in self.to_records()], schema
        )


def text_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the categorical (string-typed) features. All others are treated as numeric."""
    return [
        name for name in features if isinstance(df.schema[name].dataType, StringType)
    ]


def fit_preparation(df: DataFrame, features: Sequence[str]) -> Preparation:
    """Fit preprocessing statistics for ``features`` on all rows of ``df``."""
    return fit_preparations(df, features, [F.lit(True)])[0]


def fit_preparations(
    df: DataFrame,
    features: Sequence[str],
    subsets: Sequence[Column],
    declared: Mapping[str, Sequence[str]] = DECLARED_CATEGORIES,
) -> list[Preparation]:
    """Fit one ``Preparation`` per filter condition in ``subsets``. The subsets may overlap.

    Rows are aggregated by a subset membership bitmask, so only the counts are replicated per subset.
    """
    check_no_leakage(features)
    require_columns(df, features, "Training input")
    membership_mask = sum(
        F.when(subset, 1 << index).otherwise(0) for index, subset in enumerate(subsets)
    )
    members_df = df.withColumn("membership", membership_mask).filter(
        F.col("membership") > 0
    )
    categorical_features = text_features(df, features)
    numeric_features = [name for name in features if name not in categorical_features]
    jobs = (
        [partial(_fit_numeric_statistics, members_df, numeric_features, len(subsets))]
        if numeric_features
        else []
    )
    jobs += [
        partial(
            _fit_categorical_statistics,
            members_df,
            name,
            len(subsets),
            declared.get(name),
        )
        for name in categorical_features
    ]
    fitted_stats = ChainMap(*run_concurrently(df.sparkSession, jobs))
    default_stats = {
        name: _empty_feature_statistics(name, 0) for name in numeric_features
    }
    default_stats |= {
        name: FeatureStatistics(name, categories=declared.get(name, ()))
        for name in categorical_features
    }
    return [
        Preparation(
            tuple(
                fitted_stats.get((subset, name), default_stats[name])
                for name in features
            )
        )
        for subset in range(len(subsets))
    ]


def _fit_numeric_statistics(
    members: DataFrame, numbers: list[str], subsets: int
) -> dict[tuple[int, str], FeatureStatistics]:
    values_df = members.select(
        "membership", *(finite(name).alias(name) for name in numbers)
    )
    counts_df = materialize(
        _counts_per_subset(
            values_df.unpivot("membership", numbers, "feature", "value"), subsets
        )
    )
    summary_df = describe_counts(counts_df, ["subset", "feature"], {"median": 0.5})
    return {
        (summary.subset, summary.feature): _imputed_numeric_statistics(summary)
        for summary in summary_df.collect()
    }


def _fit_categorical_statistics(
    members: DataFrame, name: str, subsets: int, declared: Sequence[str] | None
) -> dict[tuple[int, str], FeatureStatistics]:
    counts_df = _counts_per_subset(
        members.select("membership", F.col(name).alias("text")), subsets
    )
    counts_df = counts_df.groupBy("subset", "text").agg(F.sum("count").alias("rows"))
    if (
        declared is None
        and members.select(name).dropna().distinct().count() > MAX_CATEGORIES
    ):
        raise ValueError(
            f"The feature {name} has more than {MAX_CATEGORIES} categories"
        )
    summary_df = counts_df.groupBy("subset").agg(
        F.sum(F.when(F.isnull("text"), F.col("rows")).otherwise(0)),
        F.min(F.when(F.isnotnull("text"), F.struct(-F.col("rows"), "text")))["text"],
        (
            F.sort_array(F.collect_list("text"))
            if declared is None
            else F.lit(list(declared))
        ),
    )
    return {
        (subset, name): FeatureStatistics(
            name, missing_count, fill_text=mode, categories=tuple(categories)
        )
        for subset, missing_count, mode, categories in summary_df.collect()
    }


def _counts_per_subset(values_df: DataFrame, subsets: int) -> DataFrame:
    counts_df = values_df.groupBy(*values_df.columns).count()
    replicated_df = counts_df.withColumn(
        "subset", F.explode(F.lit(list(range(subsets))))
    )
    return replicated_df.filter(F.getbit("membership", "subset") == 1)


def _imputed_numeric_statistics(summary: Row) -> FeatureStatistics:
    """Derive the post-imputation mean and standard deviation from the non-null summary, without a second pass."""
    value_count = summary.value_count
    missing_count = summary.missing_count
    if not value_count:
        return _empty_feature_statistics(summary.feature, missing_count)
    total_count = value_count + missing_count
    delta = summary.median - summary.mean
    variance = (
        summary.squared_deviations
        + delta * delta * value_count * missing_count / total_count
    ) / total_count
    mean = summary.mean + delta * missing_count / total_count
    return FeatureStatistics(
        summary.feature,
        missing_count,
        summary.median,
        mean=mean,
        scale=math.sqrt(variance) or 1.0,
    )


def _empty_feature_statistics(feature: str, missing_count: int) -> FeatureStatistics:
    return FeatureStatistics(
        feature, missing_count, fill_number=0.0, mean=0.0, scale=1.0
    )

"""Exact stratified splits, folds and class weights for rows with a unique ``udi`` and a ``label``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.operators.running import with_random_rank

SEED = 42
FOLDS = 5
TEST_SHARE = 0.2
VALIDATION_SHARE = 0.2
MONITOR_SHARE = 0.1


def with_splits(df: DataFrame, seed: int = SEED, num_folds: int = FOLDS) -> DataFrame:
    """Add three stratified assignments, all derived from one seeded random ordering of each class.

    * ``split``: ``test`` for 20% of the class, ``validation`` for 20% of the remainder, otherwise ``train``.
    * ``fold``: assigned round-robin, so fold sizes differ by at most one, with or without the test rows.
    * ``monitor``: true for 10% of the non-test rows, used for neural network early stopping.
    """
    rank = F.col("rank")
    class_size = F.col("rank_overall")
    test_size = _round_half_up(class_size * TEST_SHARE)
    validation_size = _round_half_up((class_size - test_size) * VALIDATION_SHARE)
    monitor_size = _round_half_up((class_size - test_size) * MONITOR_SHARE)
    split = F.when(rank <= test_size, "test").when(
        rank <= test_size + validation_size, "validation"
    )
    return with_random_rank(df, ["label"], "udi", F.lit(seed)).select(
        *df.columns,
        split.otherwise("train").alias("split"),
        F.pmod(rank - 1, num_folds).cast("int").alias("fold"),
        (rank > class_size - monitor_size).alias("monitor"),
    )


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add the class size as ``class_rows`` and a ``weight`` that gives labels 0 and 1 equal total weight."""
    is_failure = F.col("label") == 1
    negatives, positives = df.agg(
        F.count_if(~is_failure), F.count_if(is_failure)
    ).first()
    class_size = F.when(is_failure, positives).otherwise(negatives).cast("long")
    return df.withColumns(
        {"class_rows": class_size, "weight": balanced_weight(negatives, positives)}
    )


def balanced_weight(negatives: int, positives: int) -> Column:
    """Return the class weight for each row's ``label``, so that classes have equal total weight and the mean is 1."""
    class_total = (negatives + positives) / (2 if negatives and positives else 1)
    return F.when(F.col("label") == 1, class_total / max(positives, 1)).otherwise(
        class_total / max(negatives, 1)
    )


def _round_half_up(value: Column) -> Column:
    return F.floor(value + 0.5)

"""Running aggregates over groups that are too large for one task.

A standard window processes each group in one task, and the data is skewed: one product type or class accounts
for most rows. This module splits the sort order into range buckets and aggregates each bucket first. A small window
over those partial aggregates computes the carry-in from the preceding buckets, which is prepended to each bucket
as an extra row. No task sorts more than one bucket of a group, and no join or broadcast is needed.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.operators.layout import alias_columns, union_all
from millwright.session import get_shuffle_partitions

BUCKET_COLUMN = "_bucket"

_BUCKETS_PER_TASK = 4
_CARRY_COLUMN = "_carried"


def with_range_bucket(df: DataFrame, sort_key: Column) -> DataFrame:
    """Add a bucket ID that is non-decreasing in ``sort_key``, with buckets of roughly equal size.

    Boundaries are estimated in one pass over ``df``. They only affect load balancing, not results.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sort_key = sort_key.cast("double") + 0.0
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = df.select(sort_key.alias("_position")).approxQuantile(
        "_position", probabilities, 0.25 / num_buckets
    )
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol="_range")
    bucketed_df = bucketizer.transform(df.withColumn("_position", sort_key))
    return bucketed_df.select(
        *df.columns, F.col("_range").cast("int").alias(BUCKET_COLUMN)
    )


def running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    combine: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add an inclusive running aggregate of each of ``values``, and its group aggregate as ``<name>_overall``.

    ``df`` must have a bucket column consistent with ``order_by``, and is scanned twice. ``combine`` must be able to
    merge its own partial results, like ``sum`` and ``max``.
    """
    df = df.withColumns(dict(values))
    bucket_window = Window.partitionBy(*by).orderBy(BUCKET_COLUMN)
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = (
        df.groupBy(*by, BUCKET_COLUMN)
        .agg(*alias_columns({name: combine(name) for name in values}))
        .select(
            *by,
            BUCKET_COLUMN,
            F.lit(True).alias(_CARRY_COLUMN),
            *alias_columns(
                {name: combine(name).over(preceding_window) for name in values}
            ),
            *alias_columns(
                {f"{name}_overall": combine(name).over(total_window) for name in values}
            ),
        )
    )
    running_window = (
        Window.partitionBy(*by, BUCKET_COLUMN)
        .orderBy(F.desc_nulls_last(_CARRY_COLUMN), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = {name: combine(name).over(running_window) for name in values}
    overall = {
        f"{name}_overall": F.first(f"{name}_overall").over(running_window)
        for name in values
    }
    return (
        union_all([df, carry_df])
        .withColumns(running | overall)
        .filter(F.isnull(_CARRY_COLUMN))
        .drop(_CARRY_COLUMN)
    )


def with_random_rank(
    df: DataFrame, by: Sequence[str], key: str, salt: Column
) -> DataFrame:
    """Add a 1-based pseudorandom ``rank`` within each group, and the group size as ``rank_overall``.

    Rows are ordered by a hash of ``salt`` and the unique ``key``, so ranks are deterministic regardless of
    partitioning or task retries.
    """
    bucket_bits = (
        _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    key_hash = F.xxhash64(salt, key)
    hashed_df = df.withColumns(
        {"_draw": key_hash, BUCKET_COLUMN: F.shiftright(key_hash, 64 - bucket_bits)}
    )
    return running_aggregates(hashed_df, by, ["_draw", key], {"rank": F.lit(1)}).drop(
        "_draw", BUCKET_COLUMN
    )

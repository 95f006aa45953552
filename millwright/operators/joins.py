"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.numbers import sum_or_zero
from millwright.operators.layout import union_all
from millwright.operators.running import running_aggregates, with_range_bucket
from millwright.session import get_shuffle_partitions
from millwright.sources.storage import materialize

BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 16 * 2**20

# Keys with this share of the rows are salted. At most 1 / share keys qualify; milder skew is left to AQE.
_HOT_KEY_SHARE = 0.005
_TILE_ROWS = 1000


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count is small, else a sort-merge join. Expects a narrow, materialised table."""
    return (
        F.broadcast(lookup_df)
        if lookup_df.count() <= BROADCAST_ROW_LIMIT
        else lookup_df.hint("merge")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    width: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` of any size with few rows per key.

    A small lookup is broadcast. Otherwise one pass over the key column finds the hot keys, their rows are
    salted by the ``spread_by`` columns, and only their lookup rows are replicated. Null keys never match
    and are also salted. ``how`` must be an inner or left join type. If ``df`` is expensive to compute, pass a
    cheaper DataFrame with the same hot keys as ``like``. ``width`` sets the partition count of a salted join.
    """
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    (hot_keys,) = (
        (df if like is None else like).freqItems([key], _HOT_KEY_SHARE).first()
    )
    is_hot_key = F.col(key).isin([value for value in hot_keys if value is not None])
    num_salts = width or get_shuffle_partitions(df.sparkSession)
    row_salt = F.when(
        is_hot_key | F.isnull(key), F.pmod(F.hash(*spread_by), num_salts)
    ).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    )
    salted_df, replicated_df = df.withColumn("_salt", row_salt), lookup_df.withColumn(
        "_salt", lookup_salt
    )
    if width:
        salted_df, replicated_df = (
            side.repartition(width, key, "_salt") for side in (salted_df, replicated_df)
        )
    # Spark estimates the exploded size from the compressed source table, so without the hint it might broadcast it.
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Perform a many-to-many inner join on keys that may be skewed on both sides. Each side is read twice.

    On each side, a hot key's rows are hashed by id into buckets of about ``tile_rows`` rows. Each pair of buckets
    (a tile) becomes a separate join key, so no single key gives a task more than one tile of output.
    """
    tile_columns = ("_left", "_right")
    tagged_keys_df = union_all(
        [
            df.select(*keys, F.lit(1).alias(side))
            for df, side in zip((left_df, right_df), tile_columns)
        ]
    )
    bucket_counts_df = tagged_keys_df.groupBy(*keys).agg(
        *(F.ceil(F.count(side) / tile_rows).alias(side) for side in tile_columns)
    )
    hot_keys_df = broadcast_if_small(
        materialize(bucket_counts_df.filter(F.greatest(*tile_columns) > 1))
    )

    def assign_tiles(
        df: DataFrame, row_id: str, this_side: str, other_side: str
    ) -> DataFrame:
        return (
            df.join(hot_keys_df, list(keys), "left")
            .fillna(1, subset=tile_columns)
            .filter(F.col(other_side) > 0)
            .withColumn(this_side, F.pmod(F.xxhash64(row_id), this_side))
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            )
            # The join has a high fan-out, so AQE must not coalesce these partitions based on input size.
            .repartition(get_shuffle_partitions(df.sparkSession), *keys, *tile_columns)
        )

    right_tiles_df = assign_tiles(right_df, right_id, *reversed(tile_columns)).hint(
        "merge"
    )
    return (
        assign_tiles(left_df, left_id, *tile_columns)
        .join(right_tiles_df, [*keys, *tile_columns])
        .drop(*tile_columns)
    )


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_column: str,
    event_order: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add the latest event with the same key at or before each row's time, as the struct ``output_column``.

    ``event_order`` is the event time column followed by its tie-breakers. Both sides are unioned into one
    timeline with a running maximum, which avoids a pairwise join and splits hot keys by time range. Events are
    first deduplicated to the last one per key and time.
    """
    payload_columns = [
        column for column in events_df.columns if column not in (key, *event_order)
    ]
    grouped_events = events_df.groupBy(key, F.col(event_order[0]).alias("_time"))
    timeline_df = union_all(
        [
            df.withColumns({"_time": F.col(time_column), "_is_row": F.lit(True)}),
            grouped_events.agg(
                F.max(F.struct(*event_order, *payload_columns)).alias(output_column)
            ).withColumn("_is_row", F.lit(False)),
        ]
    )
    bucketed_df = with_range_bucket(materialize(timeline_df), F.col("_time"))
    latest_df = running_aggregates(
        bucketed_df,
        [key],
        ["_time", "_is_row"],
        {output_column: F.col(output_column)},
        combine=F.max,
    )
    return latest_df.filter("_is_row").select(*df.columns, output_column)


def _fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark sizes the table within ``spark.sql.autoBroadcastJoinThreshold``, and it is small unpacked too."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        > threshold
    ):
        return False
    # JSON length approximates a row's in-memory size, regardless of column types.
    (uncompressed_bytes,) = df.agg(
        sum_or_zero(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return uncompressed_bytes <= max(threshold, BROADCAST_BYTE_LIMIT)

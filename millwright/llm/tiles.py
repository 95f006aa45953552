"""Pairwise row comparison within heavily skewed groups, where one group may hold a third of all rows."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.joins import lookup_join
from millwright.session import get_shuffle_partitions
from millwright.sources.storage import stage_table

_STRIPE_CELLS = 2**17


@dataclass(frozen=True)
class Tile:
    """One block of a group to compare with itself, or a pair of blocks with the second starting at row ``split``."""

    rows: pa.RecordBatch
    split: int

    def matches(
        self, predicate: Callable[[slice, slice], np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of each unique pair that satisfies ``predicate``, in stripes of bounded size."""
        row_count = len(self.rows)
        stripe_rows = max(1, _STRIPE_CELLS // row_count)
        for left_start in range(0, self.split, stripe_rows):
            right_start = left_start if self.split == row_count else self.split
            mask = predicate(
                slice(left_start, min(left_start + stripe_rows, self.split)),
                slice(right_start, row_count),
            )
            left, right = np.divmod(np.flatnonzero(mask), row_count - right_start)
            is_ordered = left + left_start < right + right_start
            yield left[is_ordered] + left_start, right[is_ordered] + right_start


def compare_in_tiles(
    df: DataFrame,
    group_col: str,
    id_col: str,
    block_rows: int,
    compare: Callable[[Tile], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``compare`` on tiles that cover every pair of rows with the same integer ``group_col`` exactly once.

    Large groups are hashed by ``id_col`` into blocks of about ``block_rows`` rows, and each block pair gets its own
    shuffle key. A task therefore holds two blocks at a time regardless of group size. Blocks are sorted by
    ``id_col`` to keep task retries deterministic. ``df`` is evaluated more than once.
    """
    block_counts_df = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    large_groups_df = stage_table(
        block_counts_df.filter("blocks > 1"), "crowded-groups"
    )
    tile_keys = [group_col, "low_block", "high_block"]
    partitioned_df = (
        lookup_join(df, large_groups_df, group_col, [id_col], "left")
        .fillna(1, subset=["blocks"])
        .withColumn("block", F.pmod(F.xxhash64(id_col), "blocks"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "met"),
                "high_block": F.greatest("block", "met"),
            }
        )
        .drop("blocks", "met")
        .repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
        .sortWithinPartitions(*tile_keys, "block", id_col)
    )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_rows in _iter_sorted_groups(batches, tile_keys):
            if len(tile_rows) > 1:
                split = np.searchsorted(
                    tile_rows["block"].to_numpy(),
                    tile_rows["low_block"][0].as_py(),
                    "right",
                )
                if (
                    split < len(tile_rows)
                    or tile_rows["low_block"][0] == tile_rows["high_block"][0]
                ):
                    yield from compare(Tile(tile_rows, int(split)))

    return partitioned_df.mapInArrow(compare_tiles, schema)


def _iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by ``keys``, concatenating groups that span batches."""
    chunks, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if chunks and key != current_key:
                yield pa.concat_batches(chunks)
                chunks = []
            chunks.append(batch[start:stop])
            current_key = key
    if chunks:
        yield pa.concat_batches(chunks)

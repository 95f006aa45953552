"""Exact average precision for large, imbalanced datasets in which failures are rare.

Average precision depends only on the number of negatives between consecutive positive scores. Scores are therefore
shuffled as arrays, keyed by group and score range, and each range is reduced to one row per positive score before
anything is written or sorted.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.ranking import ranked_counts, ranking_aggregates
from millwright.session import get_shuffle_partitions
from millwright.sources.storage import stage_table

_BATCHES_PER_PACK = 50
_TASKS_PER_RANGE = 4

_TIE_COLUMNS = ["cell", "score"]
_PACK_SCHEMA = "cell long, score_list array<double>, label_sum_list array<long>, label_count_list array<long>"


def average_precisions(
    scored_df: DataFrame, group_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Compute the row count (``rows``) and ``average_precision`` per group in a single scan of ``scored_df``.

    ``group_col`` must hold non-negative integers. The ascending ``boundaries`` split the scores into ranges that
    fit in one task. They only affect load balancing, not results.
    """
    counts_df = stage_table(
        counts_at_failures(scored_df, group_col, boundaries), "failure-scores"
    )
    average_precision, _ = ranking_aggregates()
    row_count = F.sum(F.col("positives") + F.col("negatives")).alias("rows")
    return (
        ranked_counts(counts_df, [group_col])
        .groupBy(group_col)
        .agg(row_count, average_precision)
    )


def counts_at_failures(
    scored_df: DataFrame, group_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Count classes per score, rounding negatives down to the nearest positive score or their range's minimum."""
    num_ranges = len(boundaries) + 1

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_PACK):
            groups, labels, scores = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            table = pa.table(
                [
                    groups * num_ranges + np.searchsorted(boundaries, scores),
                    scores,
                    labels,
                ],
                [*_TIE_COLUMNS, "label"],
            )
            counts = table.group_by(_TIE_COLUMNS, use_threads=False).aggregate(
                [("label", "sum"), ("label", "count")]
            )
            list_aggs = [
                (name, "list") for name in ("score", "label_sum", "label_count")
            ]
            yield from counts.group_by("cell", use_threads=False).aggregate(
                list_aggs
            ).to_batches()

    def reduce_range(packed: pa.Table) -> pa.Table:
        scores, positives, totals = (
            column.combine_chunks().flatten().to_numpy()
            for column in packed.columns[1:]
        )
        thresholds = np.unique(np.append(scores[positives > 0], scores.min()))
        bin_ids = np.searchsorted(thresholds, scores, side="right") - 1
        sums = [
            np.bincount(bin_ids, counts, len(thresholds)).astype(np.int64)
            for counts in (positives, totals - positives)
        ]
        group_ids = np.full(len(thresholds), packed["cell"][0].as_py() // num_ranges)
        return pa.table(
            [group_ids, thresholds, *sums],
            names=[group_col, "score", "positives", "negatives"],
        )

    return (
        scored_df.select(F.col(group_col).cast("long"), "label", "score")
        .mapInArrow(pack_batches, _PACK_SCHEMA)
        .repartition(
            max(
                get_shuffle_partitions(scored_df.sparkSession),
                _TASKS_PER_RANGE * num_ranges,
            ),
            "cell",
        )
        .groupBy("cell")
        .applyInArrow(
            reduce_range,
            f"{group_col} long, score double, positives long, negatives long",
        )
    )

"""Exact counts of string values, with per-task memory independent of table size."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.session import get_shuffle_partitions


def cell_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each distinct ``cell`` value (string or null) per ``column_name``.

    Before shuffling, a plain ``groupBy`` holds every distinct value in a file split, which for ids is every value.
    Pre-aggregating per Arrow batch handles skew just as well, and the shuffle partition count scales with the table.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, column in enumerate(batch.columns):
                values, counts = column.value_counts().flatten()
                yield pa.record_batch(
                    {
                        "place": pa.repeat(index, len(values)),
                        "cell": values,
                        "count": counts,
                    }
                )

    strings_df = df.select(*(F.col(name).cast("string") for name in columns))
    return (
        strings_df.mapInArrow(count_batches, "place long, cell string, count long")
        .repartition(
            get_shuffle_partitions(df.sparkSession, df.count() * len(columns)),
            "place",
            "cell",
        )
        .groupBy("place", "cell")
        .agg(F.sum("count").alias("count"))
        .select(
            F.lit(list(columns))[F.col("place")].alias("column_name"), "cell", "count"
        )
    )

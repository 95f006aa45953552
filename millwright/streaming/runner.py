"""Shared streaming utilities: deduplication and a sink that commits each micro-batch exactly once.

Duplicates are dropped no matter how late they arrive, so the streams use no watermark and their state is unbounded.
State is therefore stored on disk in RocksDB, unless the session configures another state store.

A commit checks only its own version and the previous one, whose manifest lists the segments of the append-only tables.
Compaction is tiered: every 8th batch merges the previous 7 into its own directory, every 64th the previous 63, and so
on, up to a size limit. As a result, neither commits nor reads need to access every earlier batch.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.sources.storage import (
    materialize,
    read_text,
    get_size_bytes,
    write_text,
)
from millwright.sources.versions import VersionedFolder, table_path, write_tables

COMPACTION_FAN_IN = 8
# Maximum number of bytes a batch may rewrite during compaction.
COMPACTION_BYTES = 2**30

_PARTS_FILE = "parts.json"
_COPY_SALTS = 64

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class _Segment(NamedTuple):
    """A version directory containing the rows appended from ``first_batch`` through its own batch."""

    name: str
    first_batch: int
    size: int


@dataclass(frozen=True)
class Batch:
    """A micro-batch's new ``rows``, the ``previous`` batch's directory, and the directories to compact."""

    rows: DataFrame
    previous: str | None
    compacted: Sequence[str]

    def append(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Return the data to publish for each table: its new rows plus those of any segments being compacted."""
        if not self.compacted:
            return tables
        return {
            table: df.unionByName(
                _read_table(self.rows.sparkSession, self.compacted, table)
            ).hint("rebalance")
            for table, df in tables.items()
        }

    def add_to_totals(
        self, increments_df: DataFrame, table: str, key: str
    ) -> DataFrame:
        """Add counts per ``key`` to the running totals that the previous batch published in ``table``."""
        if not self.previous:
            return increments_df
        previous_df = _read_table(
            self.rows.sparkSession, [self.previous], table
        ).select(*increments_df.columns)
        return sum_by(increments_df.unionByName(previous_df), key)


BatchTransform = Callable[[Batch], Mapping[str, DataFrame]]


def publish_batches(
    stream: DataFrame,
    output: str,
    transform: BatchTransform,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start or resume a stream that publishes each micro-batch's tables, using the batch ID as the version number.

    ``every`` is the trigger interval, such as ``"1 minute"``; if None, the stream processes all available data
    and stops. On restart, Spark may replay the last batch. Commits are idempotent: a batch that was already
    published is skipped, and partial output from an unpublished batch is never visible to readers.
    """

    def commit(rows: DataFrame, batch_id: int) -> None:
        # Materialize replayed batches too, because Spark only updates its state when the batch is computed.
        commit_batch(materialize(rows), batch_id, output, transform)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).foreachBatch(commit).trigger(**trigger)
    # A streaming query copies the session configuration when it starts.
    with _with_default_settings(stream.sparkSession, _STATE_SETTINGS):
        return writer.option("checkpointLocation", f"{output}/_checkpoint").start()


def publish_new_rows(
    stream: DataFrame, output: str, transform: BatchTransform, every: str | None
) -> StreamingQuery:
    """Like ``publish_batches``, but deduplicate rows so each is emitted only in the batch where it first arrives.

    ``dropDuplicates`` would shuffle every duplicate to the single task that holds the row's state. Partial aggregation
    combines duplicates before the shuffle instead. A row is new if its min and max batch timestamps are equal.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    seen_df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_new")
    )
    return publish_batches(
        seen_df.filter("_new").drop("_new"), output, transform, every, mode="update"
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, storing only keys in state. A salted first pass reduces skew from hot keys."""
    salted_df = stream.withColumn("_salt", F.spark_partition_id() % _COPY_SALTS)
    return salted_df.dropDuplicates([key, "_salt"]).drop("_salt").dropDuplicates([key])


def commit_batch(
    rows: DataFrame, batch_id: int, output: str, transform: BatchTransform
) -> None:
    """Publish the tables for ``batch_id``, unless that batch is already committed."""
    spark = rows.sparkSession
    versions = VersionedFolder(spark, output)
    if versions.numbered(batch_id):
        return
    previous_folder = versions.numbered(batch_id - 1) if batch_id else None
    if batch_id and not previous_folder:
        raise FileNotFoundError(f"Batch {batch_id - 1} is missing at {output}")
    segments = _read_segments(spark, previous_folder) if previous_folder else []
    first_batch = _find_compaction_start(segments, batch_id)
    retained_segments = [
        segment for segment in segments if segment.first_batch < first_batch
    ]
    batch = Batch(
        rows,
        previous_folder,
        [f"{output}/{segment.name}" for segment in segments[len(retained_segments) :]],
    )
    with versions.publishing(batch_id) as folder:
        write_tables(spark, transform(batch), folder)
        new_segment = _Segment(
            folder.rpartition("/")[2], first_batch, get_size_bytes(spark, folder)
        )
        write_text(
            spark,
            f"{folder}/{_PARTS_FILE}",
            json.dumps([*retained_segments, new_segment]),
        )


def read_batches(spark: SparkSession, output: str, *tables: str) -> list[DataFrame]:
    """Read a consistent snapshot of append-only tables as of the latest committed batch."""
    folders = [
        f"{output}/{segment.name}"
        for segment in _read_segments(spark, VersionedFolder(spark, output).current())
    ]
    return [_read_table(spark, folders, table) for table in tables]


def sum_by(df: DataFrame, key: str) -> DataFrame:
    """Group by ``key`` and sum all remaining columns."""
    return df.groupBy(key).agg(
        *(F.sum(column).alias(column) for column in df.columns if column != key)
    )


def _find_compaction_start(segments: Sequence[_Segment], batch_id: int) -> int:
    """Return the start of the longest range ending at ``batch_id`` that is due for compaction and fits the size cap."""
    first_batch, span = batch_id, COMPACTION_FAN_IN
    while (batch_id + 1) % span == 0:
        if (
            sum(
                segment.size
                for segment in segments
                if segment.first_batch > batch_id - span
            )
            > COMPACTION_BYTES
        ):
            break
        first_batch, span = batch_id + 1 - span, span * COMPACTION_FAN_IN
    return first_batch


def _read_segments(spark: SparkSession, folder: str) -> list[_Segment]:
    return [
        _Segment(*entry)
        for entry in json.loads(read_text(spark, f"{folder}/{_PARTS_FILE}"))
    ]


def _read_table(spark: SparkSession, folders: Sequence[str], table: str) -> DataFrame:
    return spark.read.parquet(*(table_path(folder, table) for folder in folders))


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already configured on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

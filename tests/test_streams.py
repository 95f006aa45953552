"""Tests that streaming results are consistent across micro-batch boundaries, late duplicates and restarts."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from millwright.cli import EXIT_RUN_ERROR, main
from millwright.sources import versions
from millwright.sources.tables import read_table
from millwright.sources.versions import VersionedFolder
from millwright.streaming import runner
from millwright.streaming.runner import read_batches
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_raw_line,
    make_reading,
    table,
)


class StreamSource:
    """Test harness that runs a stream and appends to its input tables between runs."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.input = str(base_dir / "in")
        self.output = str(base_dir / "out")

    def add(self, name, rows):
        df = table(self.spark, name, rows) if isinstance(rows, list) else rows
        df.coalesce(1).write.mode("append").parquet(f"{self.input}/{name}.parquet")

    def run(self, stream, *options, status=0):
        assert (
            main(
                [
                    "stream",
                    stream,
                    "--input",
                    self.input,
                    "--output",
                    self.output,
                    *options,
                ]
            )
            == status
        )

    def crash(self, stream, after_publishing):
        """Run the stream and inject a failure once a batch is written, just before or after it is published."""
        original_publishing = VersionedFolder.publishing

        @contextmanager
        def inject_publish_failure(*args):
            with original_publishing(*args) as version_dir:
                yield version_dir
                if not after_publishing:
                    raise InterruptedError
            raise InterruptedError

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(VersionedFolder, "publishing", inject_publish_failure)
            self.run(stream, status=EXIT_RUN_ERROR)

    def current(self, name):
        return VersionedFolder(self.spark, self.output).read(name).collect()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamSource(spark, tmp_path)


def test_clean_stream_recovers_without_data_loss_or_duplicates(spark, feed):
    invalid_row = make_raw_line(9, torque_nm="NA")
    feed.add("raw_readings", [make_raw_line(1, torque_nm="0"), invalid_row])
    feed.crash("clean", after_publishing=False)
    feed.crash("clean", after_publishing=True)
    feed.add(
        "raw_readings",
        [
            make_raw_line(1, line_no=5, torque_nm="-0.0"),
            make_raw_line(1, line_no=6),
            invalid_row,
        ],
    )
    feed.run("clean")
    processed_df, quarantine_df = read_batches(
        spark, feed.output, "processed", "quarantine"
    )
    assert_same_rows(
        processed_df.select("udi", "torque_nm").collect(), [(1, 0.0), (1, 40.0)]
    )
    rejected_df = quarantine_df.select("line_no", "raw_cells.torque_nm", "reasons")
    assert_same_rows(rejected_df.collect(), [(9, "NA", ["missing:torque_nm"])])


def test_batches_are_compacted_without_directory_listing(spark, tmp_path, monkeypatch):
    def build_tables(batch):
        counts_df = batch.rows.groupBy((F.col("id") % 2).alias("parity")).count()
        return batch.append(numbers=batch.rows) | {
            "totals": batch.add_to_totals(counts_df, "totals", "parity")
        }

    monkeypatch.setattr(runner, "COMPACTION_FAN_IN", 3)
    monkeypatch.setattr(versions, "iter_names", None)
    for batch_id in [*range(9), *range(8, 14)]:
        runner.commit_batch(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            batch_id,
            str(tmp_path),
            build_tables,
        )
    (numbers_df,) = read_batches(spark, str(tmp_path), "numbers")
    assert sorted(row.id for row in numbers_df.collect()) == list(range(14))
    # Expect one file each for batches 0-8, 9-11, 12 and 13.
    assert len(numbers_df.inputFiles()) == 4
    assert dict(VersionedFolder(spark, str(tmp_path)).read("totals").collect()) == {
        0: 7,
        1: 7,
    }

    monkeypatch.setattr(runner, "COMPACTION_BYTES", 1)
    runner.commit_batch(
        spark.range(14, 15, numPartitions=1), 14, str(tmp_path), build_tables
    )
    assert len(read_batches(spark, str(tmp_path), "numbers")[0].inputFiles()) == 5


def test_late_arriving_rows_update_daily_aggregates(feed):
    feed.add(
        "raw_readings",
        [make_raw_line(1), make_raw_line(2, exported_at=make_timestamp(30), udi="x")],
    )
    feed.run("daily-quality")
    feed.add(
        "raw_readings",
        [
            make_raw_line(1),
            make_raw_line(3, exported_at=make_timestamp(1, 23), machine_failure="1"),
        ],
    )
    feed.run("daily-quality")
    expected = [
        (make_timestamp(1).date(), 2, 0, 1, 50.0),
        (make_timestamp(30).date(), 1, 1, 0, None),
    ]
    assert_same_rows(feed.current("daily_quality"), expected)


def test_labels_join_observations_regardless_of_arrival_order(feed):
    rows = [
        make_reading(1, machine_failure=1),
        make_reading(2),
        make_reading(3, product_type=None, machine_failure=None),
        make_reading(4),
    ]
    feed.add("products", rows[:3])
    feed.add("observations", [rows[0], rows[2]])
    feed.add("failures", rows[1:])
    feed.crash("failure-rates", after_publishing=True)
    assert_same_rows(feed.current("rates"), [(None, 1, None, None)])
    feed.add("observations", [rows[1], rows[3]])
    feed.add("failures", rows[:1])
    feed.run("failure-rates")
    assert_same_rows(feed.current("rates"), [(None, 1, None, None), ("M", 2, 1, 50.0)])

"""Versioned outputs with atomic publishing. Existing versions are never overwritten.

Each run writes to a new ``v<number>-<token>`` directory, then creates a commit marker with the same name in
``_published``. Readers resolve versions through these markers, so they see either all of a run's tables or
none, and an interrupted run has no visible effect. The protocol uses no renames, so it is also atomic on
object stores. Old versions are retained until their owner deletes them.

Streams assign their own consecutive version numbers, starting at 0. Their token is an attempt counter, so a version
can be looked up by number without a directory listing.
"""

import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from millwright.session import run_concurrently
from millwright.sources.storage import exists, iter_names, write_table, write_text

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VersionedFolder:
    """An output location and its published versions."""

    spark: SparkSession
    root: str

    def published(self) -> dict[int, str]:
        """Return the published version directories keyed by version number, oldest first."""
        marker_names = sorted(iter_names(self.spark, f"{self.root}/_published"))
        return {
            int(name[1:].partition("-")[0]): f"{self.root}/{name}"
            for name in marker_names
        }

    def numbered(self, version: int) -> str | None:
        """Return the directory published under a writer-assigned version number, or None."""
        name, is_published = self._last_attempt(version)
        return f"{self.root}/{name}" if is_published else None

    def latest(self) -> str | None:
        """Return the latest published version directory, or None. Uses binary search for streaming outputs."""
        if not self.numbered(0):
            return next(reversed(self.published().values()), None)
        upper_bound = next(
            2**exponent for exponent in count() if not self.numbered(2**exponent)
        )
        return self.numbered(
            bisect_left(
                range(upper_bound), True, key=lambda version: not self.numbered(version)
            )
            - 1
        )

    def current(self) -> str:
        """Return the latest published version directory, raising FileNotFoundError if there is none."""
        if not (folder := self.latest()):
            raise FileNotFoundError(f"Nothing has been published at {self.root}")
        return folder

    def read(self, table: str) -> DataFrame:
        """Read a Parquet table from the latest published version."""
        return self.spark.read.parquet(table_path(self.current(), table))

    @contextmanager
    def publishing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version directory and publish it if the block exits without an error."""
        if version is None:
            name = (
                f"v{max(self.published(), default=0) + 1:010d}-{uuid.uuid4().hex[:8]}"
            )
        else:
            name, _ = self._last_attempt(version)
        yield f"{self.root}/{name}"
        write_text(self.spark, f"{self.root}/_published/{name}", "")
        log.info("Published %s/%s", self.root, name)

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish Parquet tables as a single version and return DataFrames backed by the written files."""
        with self.publishing() as folder:
            return write_tables(self.spark, tables, folder)

    def _last_attempt(self, version: int) -> tuple[str, bool]:
        """Return ``(name, is_published)`` for the version's published attempt, or else its first unused attempt."""
        for attempt in count():
            name = f"v{version:010d}-{attempt:08x}"
            is_published = exists(self.spark, f"{self.root}/_published/{name}")
            if is_published or not exists(self.spark, f"{self.root}/{name}"):
                return name, is_published


def table_path(folder: str, table: str) -> str:
    """Return the path of a Parquet table under ``folder``."""
    return f"{folder}/{table}.parquet"


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write Parquet tables concurrently and return DataFrames backed by the written files."""
    write_actions = [
        partial(write_table, df, table_path(folder, name))
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_actions)))


def resolve_current_version(spark: SparkSession, path: str) -> str:
    """Return the latest version directory if ``path`` is a versioned output, otherwise ``path`` itself."""
    return VersionedFolder(spark, path).latest() or path

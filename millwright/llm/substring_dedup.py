"""Substring deduplication: remove passages that already occur in an earlier document.

Each fixed-size sliding window of words gets a Rabin-Karp hash. Spark groups the windows by hash to find the
first document containing each one, and later occurrences are merged into maximal removal intervals.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    WHITE_SPACE,
    Words,
    expand_runs,
    lengths_to_offsets,
    text_slices,
)
from millwright.llm.corpus import (
    select_document_texts,
    deduplicate_by_id,
    sanitized_text,
)
from millwright.llm.edits import apply_edits
from millwright.session import get_shuffle_partitions
from millwright.sources.storage import stage_table

# Odd bases for two independent rolling hashes modulo 2^64: one identifies a window, the other selects its bucket.
_WINDOW_HASH_BASE = 0x9E3779B97F4A7C15
_BUCKET_HASH_BASE = 0xD1342543DE82EF95

_WORD_WITH_SPACE_PATTERN = re.compile(r"\S+\s*", re.ASCII)
_WINDOW_BUCKET_SCHEMA = "bucket int, settled boolean, hash array<long>, doc_id array<long>, start array<int>"


def remove_repeated_passages(documents: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_words``, ``n_removed`` and ``removed`` columns.

    A word is removed if it is in a window of ``window_words`` words that also occurs in a document with a smaller
    ``doc_id``. Windows are matched on the original input, and repeats confined to one document are kept. ``removed``
    lists the maximal intervals as zero-based word indices, with ``stop`` exclusive. Remaining text keeps its spacing.

    Two windows match if they have the same 64-bit hash and the same bucket, which comes from a second hash. The
    collision probability therefore depends on the size of a shuffle partition rather than the whole corpus.

    Null text has no words and stays null; text shorter than a window is unchanged. Input text is never truncated.
    Rows with a null ID are dropped and the rest are deduplicated by ID. Other columns pass through unless an output
    column overwrites them. Empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    documents = deduplicate_by_id(documents.drop("n_words", "n_removed", "removed"))
    starts_by_doc = _find_duplicate_windows(
        select_document_texts(documents), window_words
    ).groupBy("doc_id")
    starts_by_doc = starts_by_doc.agg(
        F.sort_array(F.collect_list("start")).alias("starts")
    )
    edits_df = starts_by_doc.select(
        "doc_id", _merge_windows(F.col("starts"), window_words).alias("removed")
    )
    with_counts_df = documents.withColumn(
        "n_words", F.regexp_count(sanitized_text(), F.lit(r"\S+")).cast("long")
    )
    deduplicated_df = apply_edits(
        with_counts_df,
        stage_table(edits_df, "removed-passages"),
        "removed",
        _remove_intervals,
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span.stop - span.start,
    )
    return deduplicated_df.withColumn("n_removed", n_removed)


def rolling_hashes(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Compute the polynomial hash modulo 2^64 of every window of ``width`` values, each in O(1) using prefix sums."""
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(values * inverse_powers)]
    )
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[width - 1 :]


def _find_duplicate_windows(df: DataFrame, window_words: int) -> DataFrame:
    """Return the ``doc_id`` and ``start`` of every window that also occurs in a document with a smaller ID.

    Windows are packed into arrays per bucket, which roughly halves the shuffle size compared with one row each.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _bucket_windows(batch, window_words, num_buckets)
            for batch in text_slices(batches)
        )

    # A window's bucket depends on the other documents in its batch, so sort to keep task retries deterministic.
    packed_df = (
        df.sortWithinPartitions("doc_id")
        .mapInArrow(hash_windows, _WINDOW_BUCKET_SCHEMA)
        .repartitionById(num_buckets, "bucket")
    )
    windows_df = packed_df.select(
        "bucket", "settled", F.inline(F.arrays_zip("hash", "doc_id", "start"))
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("hash", "bucket", "settled"))
    return (
        windows_df.withColumn("first", min_doc_id)
        .filter("settled OR doc_id > first")
        .select("doc_id", "start")
    )


def _bucket_windows(
    batch: pa.RecordBatch, window_words: int, num_buckets: int
) -> pa.RecordBatch:
    """Hash all windows in a batch of documents and group them by bucket.

    A window that occurs in an earlier document of the same batch is a known duplicate and is marked ``settled``.
    It is partitioned by document ID instead of by hash, so very frequent passages do not cause partition skew.
    """
    words = Words.of(batch["text"])
    encoded = words.strings.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]
    rows, starts = expand_runs(np.maximum(words.counts - window_words + 1, 0))
    positions = words.offsets[rows] + starts
    doc_ids = batch["doc_id"].to_numpy()[rows]
    window_hashes = rolling_hashes(word_hashes, window_words, _WINDOW_HASH_BASE)[
        positions
    ].view(np.int64)
    bucket_hashes = rolling_hashes(word_hashes, window_words, _BUCKET_HASH_BASE)[
        positions
    ]

    hash_indices = pa.array(window_hashes).dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(hash_indices), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, hash_indices, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[hash_indices]
    window_hashes[is_duplicate] = doc_ids[is_duplicate]
    bucket_hashes[is_duplicate] = doc_ids[is_duplicate].view(np.uint64) * np.uint64(
        _BUCKET_HASH_BASE
    )

    group_keys = (
        2 * ((bucket_hashes >> 32) * num_buckets >> 32) + is_duplicate
    ).astype(np.min_scalar_type(2 * num_buckets))
    order = np.argsort(group_keys, kind="stable")
    unique_keys, group_sizes = np.unique(group_keys, return_counts=True)
    offsets = lengths_to_offsets(group_sizes).astype(np.int32)
    columns = {
        "hash": window_hashes,
        "doc_id": doc_ids,
        "start": starts.astype(np.int32),
    }
    return pa.record_batch(
        {"bucket": (unique_keys // 2).astype(np.int32), "settled": unique_keys % 2 == 1}
        | {
            name: pa.ListArray.from_arrays(offsets, column[order])
            for name, column in columns.items()
        }
    )


def _merge_windows(starts: Column, window_words: int) -> Column:
    """Merge overlapping or adjacent windows into intervals. ``starts`` must be sorted."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return F.coalesce(later - earlier > window_words, F.lit(True))

    first_starts = F.filter(
        starts, lambda start, index: has_gap(F.get(starts, index - 1), start)
    )
    last_starts = F.filter(
        starts, lambda start, index: has_gap(start, F.get(starts, index + 1))
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(
            first.alias("start"), (last + window_words).alias("stop")
        ),
    )


def _remove_intervals(text: str, intervals: list[dict]) -> str:
    """Remove the words in ``intervals`` from the text, along with their trailing whitespace."""
    indent = text[: len(text) - len(text.lstrip(WHITE_SPACE))]
    words = _WORD_WITH_SPACE_PATTERN.findall(text)
    boundaries = [
        0,
        *(interval[key] for interval in intervals for key in ("start", "stop")),
        len(words),
    ]
    return indent + "".join(
        "".join(words[start:stop]) for start, stop in batched(boundaries, 2)
    )

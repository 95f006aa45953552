"""Distributed Bloom filters that test whether a hash occurs in a table at least once or at least twice.

Each task records the bits it sets in a seen-once filter, and the bits it sets again in a seen-twice filter.
The filters grow with the table, so they are stored sparsely and merged segment by segment on the executors. Only a
copy folded to a bounded size is broadcast. Folding can add false positives, but never false negatives.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import group_values_by_row

MAX_FILTER_BYTES = 64 * 2**20

_PROBES = 3
_MERGED_BITS_PER_HASH = 64
_FOLDED_BITS_PER_HASH = 8
_SEGMENT_BITS = 2**24
_HASHES_PER_CHUNK = 2**20
_PARTIAL_FILTER_SCHEMA = "segment long, once array<int>, twice array<int>"


def build_bloom_filter(
    hashes: DataFrame,
    min_occurrences: Literal["once", "twice"],
    max_bytes: int = MAX_FILTER_BYTES,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return an executor-side test of whether each hash may reach ``min_occurrences`` in the 64-bit ``hash`` column.

    ``hashes`` is counted first, so it should be a materialized table.
    """
    capacity = 1 << max(hashes.count(), 8).bit_length()
    merged_bits = capacity * _MERGED_BITS_PER_HASH
    folded_bits = max(
        64, min(capacity * _FOLDED_BITS_PER_HASH, 4 << max_bytes.bit_length())
    )

    def build_partial_filters(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_hash_chunks(batches):
            once, twice = _build_occurrence_filters(_bit_positions(chunk, merged_bits))
            segments = np.unique(once // _SEGMENT_BITS)
            filters = [
                group_values_by_row(
                    np.searchsorted(segments, bits // _SEGMENT_BITS),
                    pa.array((bits % _SEGMENT_BITS).astype(np.int32)),
                    len(segments),
                )
                for bits in (once, twice)
            ]
            yield pa.record_batch(
                [pa.array(segments), *filters], ["segment", "once", "twice"]
            )

    def merge_and_fold(partials: pa.Table) -> pa.Table:
        bits = np.concatenate(
            [
                partials[name].combine_chunks().flatten().to_numpy()
                for name in ("once", "twice")
            ]
        )
        once, twice = _build_occurrence_filters(bits)
        set_bits = (once if min_occurrences == "once" else twice).astype(np.int64)
        word_idx, bit_idx = np.divmod(
            (partials["segment"][0].as_py() * _SEGMENT_BITS + set_bits) % folded_bits,
            64,
        )
        return pa.table({"word": word_idx.astype(np.int32), "bits": 1 << bit_idx})

    partials = hashes.select("hash").mapInArrow(
        build_partial_filters, _PARTIAL_FILTER_SCHEMA
    )
    folded = partials.groupBy("segment").applyInArrow(
        merge_and_fold, "word int, bits long"
    )
    nonzero_words = folded.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitset = np.zeros(folded_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitset = hashes.sparkSession.sparkContext.broadcast(bitset)

    def might_contain(candidates: np.ndarray) -> np.ndarray:
        bits = _bit_positions(candidates, folded_bits)
        return ((broadcast_bitset.value[bits >> 6] >> (bits & 63)) & 1).all(axis=0)

    return might_contain


def _bit_positions(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return each hash's bit positions, one row per probe. ``num_bits`` is a power of two, so filters fold by modulo."""
    hashes = hashes.view(np.uint64)
    strides = (hashes >> 32) | (hashes << 32) | 1
    return (
        (hashes + np.arange(_PROBES, dtype=np.uint64)[:, None] * strides)
        & (num_bits - 1)
    ).astype(np.int64)


def _build_occurrence_filters(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit positions that occur at least once and those that occur at least twice."""
    once, counts = np.unique(bits, return_counts=True)
    return once, once[counts > 1]


def _iter_hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's hashes in chunks of bounded size."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch["hash"].to_numpy())
        count += len(batch)
        if count >= _HASHES_PER_CHUNK:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)

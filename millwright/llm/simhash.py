"""Detect near-duplicate documents with SimHash and an inverted index on fingerprint byte position and value.

Two fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. They must therefore share
one of the first d + 1 bytes, so only those are indexed. Within each posting list, pairs with at least 8 - d
matching bytes become candidates and are verified by exact Hamming distance.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import Words, expand_runs, raw_bytes, text_slices
from millwright.llm.components import connected_components, union_sets
from millwright.llm.corpus import select_document_texts, deduplicate_by_id
from millwright.llm.tiles import Tile, compare_in_tiles
from millwright.operators.joins import lookup_join
from millwright.sources.storage import stage_table

_FINGERPRINT_BYTES = 8
_SLICE_BYTES = 2**19
_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


def simhash_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4, seed: int = 42
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected. Grouping is transitive and the search is exact.

    Null, empty or blank text has fingerprint 0 and is grouped like any other. Text is never truncated. Rows with
    a null ID are dropped, the rest are deduplicated by ID, and other columns are ignored. Empty input returns
    no rows.
    """
    return group_fingerprints(
        stage_table(fingerprints(documents, shingle_words, seed), "fingerprints"),
        max_distance,
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = 4, target_list_size: int = 2048
) -> DataFrame:
    """Add ``component_id`` to a materialized table of fingerprints, deduplicating them before the search.

    ``target_list_size`` limits the mean posting list length; it affects performance only.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must lie between 0 and {_FINGERPRINT_BYTES - 1}"
        )
    distinct_df = stage_table(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    postings_df = _build_postings(distinct_df, max_distance, target_list_size)
    find_edges = partial(_link_tile, max_distance=max_distance)
    edges_df = compare_in_tiles(
        postings_df,
        "posting_list",
        "node",
        2 * target_list_size,
        find_edges,
        "node long, other long",
    )
    components_df = distinct_df.join(
        connected_components(edges_df), "node", "left"
    ).select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    return lookup_join(df, components_df, "fingerprint", ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def fingerprints(
    documents: DataFrame, shingle_words: int = 4, seed: int = 42
) -> DataFrame:
    """Compute each text's SimHash as a signed 64-bit ``fingerprint``, by bitwise majority vote of its shingle hashes.

    Shingles are word n-grams, ASCII-lowercased, joined by spaces and hashed with XXH64. Every occurrence counts,
    ties resolve to 0, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """

    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            rows, hashes = _shingle_hashes(
                Words.of(pc.ascii_lower(batch["text"])), shingle_words, seed
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": _majority_bits(rows, hashes, len(batch)),
                }
            )

    return select_document_texts(deduplicate_by_id(documents)).mapInArrow(
        hash_texts, "doc_id long, fingerprint long"
    )


def _shingle_hashes(
    words: Words, shingle_words: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every shingle."""
    text_bytes, offsets = raw_bytes(pc.binary_replace_slice(words.strings, 0, 0, " "))
    counts = words.counts
    rows, positions = expand_runs(np.maximum(counts - shingle_words + 1, counts > 0))
    first_words = words.offsets[rows] + positions
    starts = offsets[first_words] + 1
    stops = offsets[first_words + np.minimum(counts, shingle_words)[rows]]
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(text_bytes[start:stop], seed)
        for start, stop in zip(memoryview(starts), memoryview(stops))
    )
    return rows, np.fromiter(hashes, "<u8", len(rows))


def _majority_bits(rows: np.ndarray, hashes: np.ndarray, row_count: int) -> np.ndarray:
    """Return the bitwise majority of each row's hashes. Counting byte values takes 8 passes instead of 64."""
    bin_offsets = rows * 256
    votes = [
        np.bincount(bin_offsets + byte_values, minlength=row_count * 256).reshape(
            row_count, 256
        )
        @ _BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
    ]
    bits = 2 * np.hstack(votes) > np.bincount(rows, minlength=row_count)[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()


def _build_postings(
    distinct_df: DataFrame, max_distance: int, target_list_size: int
) -> DataFrame:
    """Assign each fingerprint to posting lists keyed by byte position and value.

    A single position has only 256 lists. If their mean length would exceed ``target_list_size``, composite keys of
    k positions are used: near-duplicate fingerprints also share k of their first ``max_distance`` + k bytes.
    """
    count, key_width = distinct_df.count(), 1
    while (
        count > target_list_size * 256**key_width
        and key_width < _FINGERPRINT_BYTES - max_distance
    ):
        key_width += 1
    byte_cols = [
        F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(255)
        for position in range(_FINGERPRINT_BYTES)
    ]
    posting_keys = [
        F.xxhash64(F.lit(index), *(byte_cols[position] for position in positions))
        for index, positions in enumerate(
            combinations(range(max_distance + key_width), key_width)
        )
    ]
    return distinct_df.withColumn("posting_list", F.explode(F.array(*posting_keys)))


def _link_tile(tile: Tile, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the tile's near-duplicate pairs, emitting at most one edge per node."""
    hashes = tile.rows["fingerprint"].to_numpy().view(np.uint64)

    def is_candidate_pair(left: slice, right: slice) -> np.ndarray:
        matching_bytes = (hashes[left, None] ^ hashes[right]).view(np.uint8) == 0
        return (
            np.bitwise_count(matching_bytes.view(np.uint64))
            >= _FINGERPRINT_BYTES - max_distance
        )

    roots = np.arange(len(hashes))
    for left, right in tile.matches(is_candidate_pair):
        is_near_duplicate = (
            np.bitwise_count(hashes[left] ^ hashes[right]) <= max_distance
        )
        union_sets(roots, left[is_near_duplicate], right[is_near_duplicate])
    if (has_parent := roots != np.arange(len(hashes))).any():
        nodes = tile.rows["node"].to_numpy()
        yield pa.record_batch(
            {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}
        )

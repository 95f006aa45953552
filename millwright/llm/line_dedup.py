"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and licence notices.

The first pass hashes every line into seen-once and seen-twice Bloom filters. The second pass shuffles only the
candidate lines that match the seen-twice filter, verifies them by exact text and selects the document that
retains them.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import WHITE_SPACE, expand_runs, text_slices
from millwright.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from millwright.llm.corpus import (
    select_document_texts,
    deduplicate_by_id,
    sanitized_text,
)
from millwright.llm.edits import apply_edits
from millwright.operators.joins import lookup_join
from millwright.sources.storage import stage_table

_CANDIDATE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "hash": pa.int64(),
        "key": pa.string(),
        "lines": pa.list_(pa.int32()),
    }
)


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep_in: Literal["smallest_id", "largest_id"] = "smallest_id",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove lines duplicated across documents from ``text``, and add ``n_lines`` and ``dropped_lines``.

    Lines are split on line feeds and numbered from 0. The deduplication key is the line, trimmed of whitespace
    and ASCII-lowercased. If a key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents, its lines are removed from all but the document selected by ``keep_in``.
    ``max_filter_bytes`` caps the broadcast Bloom filter; a smaller filter shuffles more lines for the same result.

    A null or empty text counts as one empty line and is unchanged; a text with every line removed becomes empty.
    Texts are never truncated. Rows with a null id are dropped and the rest are deduplicated by id. Other columns
    are preserved unless an output column overwrites them. Empty input returns no rows.
    """
    if min_length < 1 or min_documents < 2:
        raise ValueError("min_length must be at least 1 and min_documents at least 2")
    canonical_id_agg = {"smallest_id": F.min, "largest_id": F.max}[keep_in]
    documents = deduplicate_by_id(documents.drop("n_lines", "dropped_lines"))
    candidates = _find_duplicate_candidates(
        select_document_texts(documents), min_length, max_filter_bytes
    )
    grouped_by_key = candidates.groupBy("hash", F.col("key").alias("repeated_key"))
    duplicates = grouped_by_key.agg(
        canonical_id_agg("doc_id").alias("keeper"), F.count("*").alias("documents")
    )
    duplicates = stage_table(
        duplicates.filter(F.col("documents") >= min_documents), "repeated-lines"
    )
    edits = (
        lookup_join(candidates, duplicates, "hash", ["doc_id"])
        .filter("key = repeated_key AND doc_id != keeper")
        .groupBy("doc_id")
        .agg(F.sort_array(F.flatten(F.collect_list("lines"))).alias("dropped_lines"))
    )
    with_line_counts = documents.withColumn(
        "n_lines", F.size(F.split(sanitized_text(), "\n")).cast("long")
    )
    return apply_edits(
        with_line_counts,
        stage_table(edits, "dropped-lines"),
        "dropped_lines",
        _remove_lines,
    )


def _find_duplicate_candidates(
    texts: DataFrame, min_length: int, max_filter_bytes: int
) -> DataFrame:
    """Return one row per document and potentially duplicated key, with its line numbers in ``lines``."""

    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_line_keys(batch, min_length).select(["hash"])
            for batch in text_slices(batches)
        )

    hashes = stage_table(texts.mapInArrow(hash_lines, "hash long"), "line-hashes")
    seen_twice = build_bloom_filter(hashes, "twice", max_filter_bytes)

    def find_candidate_lines(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines = _extract_line_keys(batch, min_length)
            line_numbers = defaultdict(list)
            for *group_key, number in zip(
                *lines.filter(seen_twice(lines["hash"].to_numpy())).to_pydict().values()
            ):
                line_numbers[tuple(group_key)].append(number)
            candidates = pa.array(
                [(*group_key, numbers) for group_key, numbers in line_numbers.items()],
                _CANDIDATE_TYPE,
            )
            yield pa.RecordBatch.from_struct_array(candidates)

    candidates = texts.mapInArrow(
        find_candidate_lines, "doc_id long, hash long, key string, lines array<int>"
    )
    return stage_table(candidates, "suspected-lines")


def _extract_line_keys(batch: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Return the document id, hash, key and line number of every line whose key meets ``min_length``."""
    lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
    rows, line_numbers = expand_runs(pc.list_value_length(lines).to_numpy())
    keys = pc.ascii_trim(lines.flatten(), WHITE_SPACE)
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    keys = keys.take(eligible_indices)
    key_bytes = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, key_bytes), np.uint64, len(keys)
    ).view(np.int64)
    doc_ids = batch["doc_id"].take(rows[eligible_indices])
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "hash": hashes,
            "key": keys,
            "line": line_numbers[eligible_indices],
        }
    )


def _remove_lines(text: str, numbers: list[int]) -> str:
    dropped = set(numbers)
    return "\n".join(
        line for number, line in enumerate(text.split("\n")) if number not in dropped
    )

"""Benchmark decontamination: find and remove benchmark passages in training documents.

Each task builds a word-level FM-index per shard of its documents, backward-searches the benchmark's phrases,
locates their occurrences and merges them into removal spans. The documents are never shuffled for the search.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    SLICE_BYTES,
    Words,
    expand_runs,
    group_values_by_row,
    lengths_to_offsets,
    text_slices,
)
from millwright.llm.corpus import (
    select_document_texts,
    deduplicate_by_id,
    sanitized_text,
)
from millwright.llm.edits import apply_edits
from millwright.llm.fm_index import FmIndex
from millwright.operators.layout import union_all
from millwright.sources.storage import stage_table

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# Symbol 0 is reserved for the index's end sentinel. Symbol 1 separates documents so that no match spans two.
_BETWEEN_DOCUMENTS, _FIRST_WORD = 1, 2
_SPAN_FIELDS = ["first_word", "stop_word", "start", "stop"]
_SPANS = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"


class _PhraseIndex(NamedTuple):
    """The distinct n-grams of a benchmark block, as slices of ``words``, with an inverted index to their items."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    holder_offsets: np.ndarray
    holders: np.ndarray
    item_ids: pa.Array


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return ``n_words``, the merged ``spans`` of benchmark text, ``n_hit`` and ``item_ids`` for each ``doc_id``.

    Words are runs of ASCII alphanumerics and non-ASCII code points, with ASCII letters lowercased. A phrase is any
    ``ngram_size`` consecutive words of an item, or all words of a shorter item. Spans hold zero-based, end-exclusive
    word and code point offsets. ``n_hit`` counts the words in spans, and ``item_ids`` is sorted lexicographically.

    Each index covers ``shard_bytes`` of text plus at most one document. The benchmark is broadcast in blocks of
    ``block_bytes`` plus at most one item, with one pass over the documents per block.

    Null text in either input has no words, and texts are never truncated. An item with a null id still produces
    spans but is not listed; a duplicate item id is listed once. Documents with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored. With an empty benchmark, every document is clean.
    """
    if ngram_size < 1:
        raise ValueError("window_words must be at least 1")
    texts = select_document_texts(deduplicate_by_id(documents))
    block_matches = [
        _search_phrases(
            texts, _build_phrase_index(block.toArrow(), ngram_size), shard_bytes
        )
        for block in _partition_benchmark(benchmark, block_bytes)
    ]
    matches = union_all(block_matches)
    if len(block_matches) > 1:
        matches = matches.groupBy("doc_id", "n_words").agg(
            _merge_spans(F.sort_array(F.flatten(F.collect_list("spans")))).alias(
                "spans"
            ),
            F.flatten(F.collect_list("item_ids")).alias("item_ids"),
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.stop_word - span.first_word,
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    return matches.select(
        "doc_id", "n_words", "spans", n_hit.alias("n_hit"), item_ids.alias("item_ids")
    )


def remove_spans(documents: DataFrame, contamination: DataFrame) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from ``text``, and add them as a ``spans`` column.

    Clean and null texts are unchanged. Ids and other columns are handled as in ``drop_repeated_lines``.
    """
    edits = stage_table(
        contamination.filter(F.size("spans") > 0).select("doc_id", "spans"),
        "benchmark-spans",
    )
    return apply_edits(
        deduplicate_by_id(documents.drop("spans")), edits, "spans", _strip_spans
    )


def _strip_spans(text: str, spans: list[dict]) -> str:
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "stop")),
        len(text),
    ]
    return "".join(text[start:stop] for start, stop in batched(boundaries, 2))


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items, adding blocks until each holds at most ``block_bytes`` plus one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    item_size, num_blocks = F.octet_length(F.concat_ws(" ", "item_id", "text")), 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), num_blocks)
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_size) - F.max(item_size)).alias("size")
        )
        max_size = block_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= block_bytes:
            return [items.filter(block_id == i) for i in range(num_blocks)]
        num_blocks = math.ceil(num_blocks * max_size / block_bytes)


def _build_phrase_index(items: pa.Table, ngram_size: int) -> _PhraseIndex:
    words = Words.of(pc.ascii_lower(items["text"].combine_chunks()), _SEPARATORS)
    encoded = words.strings.dictionary_encode()
    word_counts = words.counts
    codes = encoded.indices.to_numpy()
    item_indices, positions = expand_runs(
        np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    )
    starts = words.offsets[item_indices] + positions
    lengths = np.minimum(word_counts, ngram_size)[item_indices]

    # Deduplicate n-grams by refining their ids word by word, so a phrase shared by many items is searched once.
    phrase_ids = np.zeros(len(starts), np.int64)
    for offset in range(ngram_size):
        word = np.where(
            offset < lengths, codes.take(starts + offset, mode="clip") + 1, 0
        )
        _, first_idx, phrase_ids = np.unique(
            phrase_ids * (len(codes) + 1) + word, return_index=True, return_inverse=True
        )
    posting_phrase_ids, item_indices = np.divmod(
        np.unique(phrase_ids * len(items) + item_indices), max(len(items), 1)
    )
    return _PhraseIndex(
        encoded.dictionary,
        codes,
        starts[first_idx].astype(np.int32),
        lengths[first_idx].astype(np.int32),
        lengths_to_offsets(np.bincount(posting_phrase_ids)),
        item_indices.astype(np.int32),
        items["item_id"].combine_chunks(),
    )


def _search_phrases(
    texts: DataFrame, phrases: _PhraseIndex, shard_bytes: int
) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(tuple(phrases))

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_shard(shard, _PhraseIndex(*broadcast_index.value))
            for shard in text_slices(batches, shard_bytes)
        )

    return texts.mapInArrow(
        search_shards,
        f"doc_id long, n_words long, spans {_SPANS}, item_ids array<string>",
    )


def _search_shard(shard: pa.RecordBatch, phrases: _PhraseIndex) -> pa.RecordBatch:
    words = Words.of(pc.ascii_lower(shard["text"]), _SEPARATORS)
    encoded = words.strings.dictionary_encode()
    offsets = words.offsets
    index = FmIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD, offsets[1:], _BETWEEN_DOCUMENTS
        )
    )
    symbols = (
        pc.add(pc.index_in(phrases.vocabulary, encoded.dictionary), _FIRST_WORD)
        .fill_null(0)
        .to_numpy()
    )
    first_rows, match_counts = index.search(
        symbols[phrases.words], phrases.starts, phrases.lengths
    )
    phrase_ids, match_idx = expand_runs(match_counts)
    positions = index.locate(first_rows[phrase_ids] + match_idx)

    sort_order = np.argsort(positions)
    positions = positions[sort_order]
    phrase_ids = phrase_ids[sort_order]
    rows = np.searchsorted(offsets + np.arange(len(offsets)), positions, "right") - 1
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"],
            "n_words": np.diff(offsets),
            "spans": _build_spans(
                words, rows, positions - rows, phrases.lengths[phrase_ids]
            ),
            "item_ids": _matched_item_ids(phrases, rows, phrase_ids, len(shard)),
        }
    )


def _build_spans(
    words: Words, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Build each document's spans by merging sorted matches that overlap or are adjacent."""
    max_stops = np.maximum.accumulate(starts + lengths)
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > max_stops[:-1])
    rows, starts, stops = (
        rows[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        max_stops[is_boundary[1:]],
    )

    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )
    char_base, char_start, char_stop = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            words.text_offsets[rows],
            words.starts[starts],
            words.stops[stops - 1],
        )
    )
    base = words.offsets[rows]
    spans = pa.StructArray.from_arrays(
        [starts - base, stops - base, char_start - char_base, char_stop - char_base],
        _SPAN_FIELDS,
    )
    return group_values_by_row(rows, spans, len(words.text_offsets) - 1)


def _matched_item_ids(
    phrases: _PhraseIndex, rows: np.ndarray, phrase_ids: np.ndarray, row_count: int
) -> pa.Array:
    """For each document, return the ids of the benchmark items that contain any of its matched phrases."""
    rows, phrase_ids = np.divmod(np.unique(rows << 32 | phrase_ids), 2**32)
    starts = phrases.holder_offsets[phrase_ids]
    pair_idx, offsets = expand_runs(phrases.holder_offsets[phrase_ids + 1] - starts)
    rows, item_indices = np.divmod(
        np.unique(rows[pair_idx] << 32 | phrases.holders[starts[pair_idx] + offsets]),
        2**32,
    )
    return group_values_by_row(rows, phrases.item_ids.take(item_indices), row_count)


def _merge_spans(sorted_spans: Column) -> Column:
    """Merge a document's overlapping or adjacent spans from different benchmark blocks."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged = last.withField("stop_word", F.greatest(last.stop_word, span.stop_word))
        merged = merged.withField("stop", F.greatest(last.stop, span.stop))
        extended = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged)
        return F.when(span.first_word <= last.stop_word, extended).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(sorted_spans, F.array().cast(_SPANS), merge_span)

"""Compute exact corpus word counts and map words to a fixed-size symbol set for a neural network.

The most frequent words get dedicated symbols. All other words share symbols through suffix hash buckets, and each
gets a fraction of its symbol's probability proportional to its count plus one. Every word in the corpus therefore
has its own probability, while the network and the broadcast data stay bounded in size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    Words,
    as_binary,
    group_values_by_row,
    lengths_to_offsets,
    raw_bytes,
    text_slices,
)
from millwright.llm.recurrent import END
from millwright.operators.joins import lookup_join
from millwright.sources.storage import stage_table

SYMBOL_TYPE = np.dtype("<u2")

_SLICE_BYTES = 4 * 2**20
_MAX_BUFFERED_WORDS_PER_TASK = 2**20
_COMMON_WORD_BYTES = 64
_SUFFIX_BYTES = 3


@dataclass(frozen=True)
class Vocabulary:
    """The full word ``counts`` table, its in-memory ``common`` subset, and the smoothed mass of each symbol."""

    counts: DataFrame
    common: pa.Table
    ending_symbols: np.ndarray
    masses: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int


def count_vocabulary(
    texts_df: DataFrame, num_symbols: int, max_common_words: int
) -> Vocabulary:
    """Build a vocabulary by counting the ASCII-lowercased words in ``texts_df``, plus one end token per text."""
    counts_df = texts_df.select("text").mapInArrow(
        _count_words, "word string, count long"
    )
    counts_df = stage_table(
        counts_df.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )

    # Find the common-word cutoff from a log-frequency histogram (at most 512 bins) to avoid sorting the vocabulary.
    frequency_bin = F.floor(8 * F.log2("count"))
    histogram = sorted(
        counts_df.groupBy(frequency_bin).agg(F.count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    bin_ids, words_per_bin, tokens_per_bin = (
        np.array(histogram, np.int64).reshape(-1, 3).T
    )
    cutoff_bin = int(
        bin_ids[np.cumsum(words_per_bin) > max_common_words].max(initial=-1)
    )
    common = counts_df.filter(
        (frequency_bin > cutoff_bin) & (F.octet_length("word") <= _COMMON_WORD_BYTES)
    ).toArrow()
    common = common.sort_by([("count", "descending"), ("word", "ascending")])

    num_dedicated = min(len(common), num_symbols // 2)
    num_buckets = num_symbols - 1 - num_dedicated

    @F.arrow_udf("long")
    def get_suffix_bucket(words: pa.Array) -> pa.Array:
        return pa.array(_suffix_buckets(words, num_buckets))

    # Reserve a mass of one in each bucket for out-of-vocabulary words.
    bucket_masses = np.ones(num_buckets, np.int64)
    for bucket, mass in (
        counts_df.groupBy(get_suffix_bucket("word"))
        .agg(F.sum(F.col("count") + 1))
        .collect()
    ):
        bucket_masses[bucket] += mass
    common_buckets = _suffix_buckets(common["word"].combine_chunks(), num_buckets)
    dedicated_masses = common["count"].to_numpy()[:num_dedicated] + 1
    np.subtract.at(bucket_masses, common_buckets[:num_dedicated], dedicated_masses)

    # Number the symbols after END by descending mass, so each class holds symbols of similar frequency.
    masses = np.concatenate([dedicated_masses, bucket_masses])
    mass_order = np.argsort(-masses, kind="stable")
    dedicated_symbols, suffix_symbols = np.split(
        (np.argsort(mass_order) + 1).astype(SYMBOL_TYPE), [num_dedicated]
    )
    common_symbols = np.concatenate(
        [dedicated_symbols, suffix_symbols[common_buckets[num_dedicated:]]]
    )
    num_documents = texts_df.count()
    return Vocabulary(
        counts_df,
        common.append_column("symbol", pa.array(common_symbols)),
        suffix_symbols,
        np.concatenate([[num_documents + 1], masses[mass_order]]),
        num_documents,
        int(tokens_per_bin.sum()) + num_documents,
        int(words_per_bin.sum()) + (num_documents > 0),
    )


def encode_texts(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return a materialized table of each document's ``symbols``, common-word statistics and ``rare_words``.

    ``n_known`` counts the tokens seen in training and ``log_counts`` sums log10(count + 1). Both exclude rare words.
    """
    broadcast_common = texts_df.sparkSession.sparkContext.broadcast(vocabulary.common)
    suffix_symbols = vocabulary.ending_symbols
    num_end_tokens = vocabulary.documents

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = broadcast_common.value["word"].combine_chunks().cast(pa.large_string())
        # Append a sentinel entry for words missing from the common-word table.
        common_symbols = np.append(
            broadcast_common.value["symbol"].to_numpy(), END
        ).astype(SYMBOL_TYPE)
        log_counts = np.append(
            np.log10(broadcast_common.value["count"].to_numpy() + 1.0), 0
        )
        for batch in text_slices(batches, _SLICE_BYTES):
            words = Words.of(pc.ascii_lower(batch["text"]))
            word_ids = (
                pc.index_in(words.strings, common).fill_null(len(common)).to_numpy()
            )
            rows = np.repeat(np.arange(len(batch)), words.counts)
            rare_indices = np.flatnonzero(word_ids == len(common))
            symbols = common_symbols[word_ids]
            rare_words = words.strings.take(rare_indices)
            symbols[rare_indices] = suffix_symbols[
                _suffix_buckets(rare_words, len(suffix_symbols))
            ]
            encoded = as_binary(
                np.insert(symbols, words.offsets[1:], END),
                lengths_to_offsets(words.counts + 1),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "symbols": encoded.cast(pa.binary()),
                    "n_known": words.counts
                    - np.bincount(rows[rare_indices], minlength=len(batch))
                    + (num_end_tokens > 0),
                    "log_counts": np.bincount(rows, log_counts[word_ids], len(batch))
                    + np.log10(num_end_tokens + 1),
                    "rare_words": group_values_by_row(
                        rows[rare_indices], rare_words.cast(pa.string()), len(batch)
                    ),
                }
            )

    schema = "doc_id long, symbols binary, n_known long, log_counts double, rare_words array<string>"
    return stage_table(texts_df.mapInArrow(encode_batches, schema), "encoded-texts")


def rare_word_counts(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Join to the full counts table to get each known rare word's contribution to ``n_known`` and ``log_counts``."""
    occurrences_df = encoded_df.select("doc_id", F.explode("rare_words").alias("word"))
    # A word that is rare in training can still be a hot key when scoring; a small sample detects it for salting.
    sample_df = encoded_df.sample(0.01, seed=0).select(
        F.explode("rare_words").alias("word")
    )
    matched_df = lookup_join(
        occurrences_df, vocabulary.counts, "word", ["doc_id"], like=sample_df
    )
    return matched_df.select(
        "doc_id",
        F.lit(1).alias("n_known"),
        F.log10(F.col("count") + 1).alias("log_counts"),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, aggregated map-side in a bounded buffer."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        concatenated = pa.concat_batches(partial_counts)
        encoded = concatenated["values"].dictionary_encode()
        totals = np.bincount(
            encoded.indices.to_numpy(), concatenated["counts"].to_numpy()
        ).astype(np.int64)
        return pa.table({"word": encoded.dictionary, "count": totals}).to_batches(2**16)

    buffer = []
    for batch in text_slices(batches, _SLICE_BYTES):
        words = Words.of(pc.ascii_lower(batch["text"])).strings.cast(pa.string())
        buffer.append(pa.RecordBatch.from_struct_array(words.value_counts()))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_WORDS_PER_TASK:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _suffix_buckets(words: pa.Array, num_buckets: int) -> np.ndarray:
    """Hash each word into a bucket by its last bytes, which indicate its language, part of speech and punctuation."""
    data, offsets = raw_bytes(words)
    data = np.frombuffer(data, np.uint8)
    suffixes = np.zeros(len(words), np.int64)
    for offset_from_end in range(1, _SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8
            | data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
        )
    return (suffixes * 0x9E3779B1 & 0xFFFFFFFF) * num_buckets >> 32

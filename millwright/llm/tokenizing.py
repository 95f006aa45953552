"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from millwright.llm.arrays import (
    Words,
    as_binary,
    expand_runs,
    lengths_to_offsets,
    raw_bytes,
    text_slices,
)
from millwright.llm.corpus import select_document_texts, deduplicate_by_id

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 4 * 2**20
_CACHE_BYTES = 24 * 2**20
_WORDS_PER_CALL = 256


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start`` in the document, ``length`` and ``ids``.

    Each document is tokenized and terminated with ``eos_id``. Only documents longer than ``max_tokens`` are split, into
    full pieces and a remainder. ``ids`` holds little-endian uint32 values. Executors do not need ``tokenizer_file``.

    Set ``by_word`` for a tokenizer that discards whitespace and encodes each word independently. Each distinct word
    is then encoded once and cached, which produces the same IDs several times faster.

    Null or empty text produces only ``eos_id``, and text is never truncated. Rows with a null ID are dropped, the
    rest are deduplicated by ID, and other columns are ignored. Empty input returns no rows.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Each worker deserializes a broadcast once, so its copy of the initially empty cache persists across tasks.
    broadcast_state = documents.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, cache = broadcast_state.value
        for batch in text_slices(batches, _SLICE_BYTES):
            texts = batch["text"]
            ids, offsets = (
                _encode_words(texts, encoder, cache)
                if by_word
                else _encode_texts(texts, encoder)
            )
            ids = np.insert(ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            rows, piece_indices = expand_runs(-(-token_counts // max_tokens))
            starts = piece_indices * max_tokens
            lengths = np.minimum(token_counts[rows] - starts, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "ids": as_binary(ids, lengths_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                }
            )

    texts_df = select_document_texts(deduplicate_by_id(documents))
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _encode_texts(
    texts: pa.Array, tokenizer: Tokenizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs of all texts and the offsets of the text boundaries."""
    encoded = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(encoded), ID_TYPE), lengths_to_offsets(
        np.fromiter(map(len, encoded), np.int64)
    )


def _encode_words(
    texts: pa.Array, tokenizer: Tokenizer, cache: dict[str, pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as ``_encode_texts``, tokenizing only the words missing from ``cache``."""
    words = Words.of(texts)
    cached_words = cache.get("words", words.strings[:0])
    cached_ids = cache.get("ids", pa.array([], pa.large_binary()))
    encoded = pa.concat_arrays([cached_words, words.strings]).dictionary_encode()
    uncached_chunks = batched(
        encoded.dictionary[len(cached_words) :].to_numpy(zero_copy_only=False),
        _WORDS_PER_CALL,
    )
    ids = pa.concat_arrays(
        [cached_ids, *(_ids_per_word(chunk, tokenizer) for chunk in uncached_chunks)]
    )

    # Frequent words tend to be seen first, so on overflow evict the newest entries, down to 75% of capacity.
    cumulative_bytes = lengths_to_offsets(
        pc.add(pc.binary_length(encoded.dictionary), pc.binary_length(ids)).to_numpy()
    )
    keep_count = (
        len(ids)
        if cumulative_bytes[-1] <= _CACHE_BYTES
        else np.searchsorted(cumulative_bytes, 0.75 * _CACHE_BYTES) - 1
    )
    cache.update(words=encoded.dictionary[:keep_count], ids=ids[:keep_count])

    data, offsets = raw_bytes(ids.take(encoded.indices[len(cached_words) :]))
    return np.frombuffer(data, ID_TYPE), offsets[words.offsets] // ID_TYPE.itemsize


def _ids_per_word(words: tuple[str, ...], tokenizer: Tokenizer) -> pa.Array:
    """Encode the words as one string to minimize call overhead, then split the IDs by word using token end offsets."""
    encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
    token_ends = np.fromiter(map(itemgetter(1), encoding.offsets), np.int64)
    word_starts = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
    return as_binary(
        np.array(encoding.ids, ID_TYPE),
        np.searchsorted(token_ends, word_starts, "right"),
    )

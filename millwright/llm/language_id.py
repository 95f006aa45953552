"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import lengths_to_offsets, slice_bounds
from millwright.llm.corpus import sanitized_text

UNDETERMINED_LANGUAGE = "und"

_LETTER = r"\p{L}"
_SLICE_BYTES = 2**17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercased character n-grams of up to ``max_order`` code points into 2^``bucket_bits`` buckets."""

    max_order: int = 3
    bucket_bits: int = 17

    @property
    def width(self) -> int:
        """The number of buckets, including a final sentinel bucket for n-grams that overrun their text."""
        return 2**self.bucket_bits + 1

    def sparse_rows(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield sparse matrices as (row slice, row offsets, buckets) that sum to the n-gram counts of ``texts``."""
        for rows in slice_bounds(texts, _SLICE_BYTES):
            padded = [f" {text} " for text in pc.utf8_lower(texts[rows]).to_pylist()]
            offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
            code_points = np.frombuffer(
                "".join([*padded, " " * self.max_order]).encode("utf-32-le"), "<u4"
            )
            hashes = np.ones(offsets[-1], np.uint32)
            for order in range(self.max_order):
                hashes = (
                    (hashes ^ (hashes >> 15)) + code_points[order : order + len(hashes)]
                ) * _HASH_MULTIPLIER
                buckets = (hashes >> (32 - self.bucket_bits)).astype(np.intp)
                buckets[
                    np.maximum(
                        offsets[1:, None] - 1 - np.arange(order), offsets[:-1, None]
                    )
                ] = (self.width - 1)
                yield rows, offsets[:-1], buckets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: log priors per language and log probabilities per language and bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hasher: NgramHasher


def fit_language_model(
    documents: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a naive Bayes model on the full ``text`` of every row that has a ``lang`` label and contains a letter.

    No other columns are read, rows are not deduplicated, and ``und`` is treated as unlabelled. To bound the model
    size, more than ``max_languages`` labels raise ``ValueError``. If no rows qualify, the model has no languages.
    """
    labelled = documents.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    labelled = labelled.filter(F.col("lang") != UNDETERMINED_LANGUAGE)
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"The documents carry more than {max_languages} language labels"
        )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(hasher.width, np.int64))
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                counts = counts_by_lang[lang.as_py()]
                for _, _, buckets in hasher.sparse_rows(texts):
                    counts[:-1] += np.bincount(buckets, minlength=hasher.width)[:-1]
                # The sentinel bucket holds no valid n-grams, so reuse it for the document count.
                counts[-1] += len(texts)
        for lang, counts in counts_by_lang.items():
            nonzero = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero)),
                    "bucket": nonzero,
                    "count": counts[nonzero],
                }
            )

    partial_counts = labelled.filter(F.col("text").rlike(_LETTER)).mapInArrow(
        count_ngrams, "lang string, bucket int, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), hasher.width))
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["count"].to_numpy()

    # Ignore buckets unseen in training; smoothing them would favour the language with the least text.
    seen_buckets = np.flatnonzero(counts[:, :-1].any(axis=0))
    smoothed = counts[:, seen_buckets] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen_buckets] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    return LanguageModel(
        languages.to_pylist(),
        np.log(counts[:, -1] / counts[:, -1].sum()),
        log_probabilities,
        hasher,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, using only the full ``text`` and no shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken by language sort order. Each input row, including duplicates, produces one output row. Other
    columns are preserved unless an output column overwrites them.
    """
    broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = model.languages
    log_priors = model.log_priors
    hasher = model.hasher
    if not languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED_LANGUAGE), "score": F.lit(0.0)}
        )

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        log_joint = np.tile(log_priors, (len(texts), 1))
        for rows, offsets, buckets in hasher.sparse_rows(texts):
            for lang_index, weights in enumerate(broadcast_log_probs.value):
                log_joint[rows, lang_index] += np.add.reduceat(
                    weights.take(buckets), offsets, dtype=np.float64
                )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, _LETTER)
        labels = pc.if_else(
            has_letter,
            pa.array(languages).take(log_joint.argmax(axis=1)),
            UNDETERMINED_LANGUAGE,
        )
        return pa.StructArray.from_arrays(
            [labels, pc.if_else(has_letter, posterior, 0.0)], ["lang_pred", "score"]
        )

    prediction = predict(sanitized_text())
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.0
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, and keep documents that are not ``und`` and score at least ``min_score``.

    A model with no languages cannot classify, so in that case only texts without letters are dropped.
    """
    is_identified = (F.col("lang_pred") != UNDETERMINED_LANGUAGE) & (
        F.col("score") >= min_score
    )
    return identify_languages(documents, model).filter(
        is_identified if model.languages else sanitized_text().rlike(_LETTER)
    )

"""Document scoring with a GRU language model trained on the corpus itself.

Every training token is used for both counting and training. Documents are hash-partitioned into phases, and each
phase into fixed-size shards. Each shard runs truncated backpropagation from the same starting weights, and Spark
averages the results. Sharding depends only on the data and the training config, never on the cluster.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import raw_bytes, text_slices
from millwright.llm.corpus import select_document_texts, deduplicate_by_id
from millwright.llm.recurrent import NetworkShape, log_likelihoods, train_on_stream
from millwright.llm.vocabulary import (
    SYMBOL_TYPE,
    Vocabulary,
    count_vocabulary,
    encode_texts,
    rare_word_counts,
)
from millwright.operators.layout import union_all
from millwright.session import get_shuffle_partitions

_SCORING_SLICE_BYTES = 4 * 2**20
# Weights are quantized to integer multiples of this step so the average does not depend on summation order.
_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The learning rate decays linearly over all phases of all epochs.

    Counts for up to ``max_common_words`` words are broadcast; the remaining counts are looked up with a join.
    """

    shape: NetworkShape = NetworkShape()
    epochs: int = 1
    phases_per_epoch: int = 4
    shard_tokens: int = 2**20
    learning_rate: float = 0.04
    max_common_words: int = 2**18
    seed: int = 42


def score_documents(
    documents: DataFrame,
    learn_from: Column | None = None,
    recipe: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on documents whose ``doc_id`` satisfies ``learn_from`` (all by default), then score every full text.

    Tokens are the ASCII-lowercased words plus one end token. Each ``doc_id`` gets ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, and two log10 probabilities: ``score`` from the GRU, and ``base_score``
    from a unigram model with add-one smoothing that treats all out-of-vocabulary words as a single token.

    A null or empty text contains only the end token. The hidden state carries across texts of any length. With no
    training documents, all tokens are unknown, ``base_score`` is 0 and the model is untrained. Rows with a null id
    are dropped and the rest are deduplicated by id. Other columns are ignored. Empty input returns no rows.
    """
    if not 2 < recipe.shape.symbols <= np.iinfo(SYMBOL_TYPE).max:
        raise ValueError("The network must have between 3 and 65,535 symbols")
    learn_from = F.lit(True) if learn_from is None else learn_from
    texts = select_document_texts(deduplicate_by_id(documents))
    vocabulary = count_vocabulary(
        texts.filter(learn_from), recipe.shape.symbols, recipe.max_common_words
    )
    encoded = encode_texts(texts, vocabulary)
    weights = _train(encoded.filter(learn_from), vocabulary, recipe)

    scored = _score_symbols(encoded, vocabulary, recipe.shape, weights)
    partial_scores = union_all([scored, rare_word_counts(encoded, vocabulary)])
    totals = partial_scores.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in partial_scores.columns[1:])
    )
    log_total = math.log10(vocabulary.tokens + vocabulary.distinct_tokens + 1)
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("log_counts") + F.col("log_unit_share")).alias("score"),
    )


def _train(
    encoded: DataFrame, vocabulary: Vocabulary, recipe: TrainingConfig
) -> np.ndarray:
    weights = recipe.shape.initial_weights(vocabulary.masses, recipe.seed)
    num_shards = math.ceil(
        vocabulary.tokens / recipe.phases_per_epoch / recipe.shard_tokens
    )
    num_phases = recipe.epochs * recipe.phases_per_epoch if num_shards else 0
    num_partitions = min(num_shards, get_shuffle_partitions(encoded.sparkSession))
    for phase in range(num_phases):
        epoch, phase_in_epoch = divmod(phase, recipe.phases_per_epoch)
        doc_hash = F.xxhash64(F.lit(recipe.seed + epoch), "doc_id")
        sharded = encoded.filter(
            F.pmod(doc_hash, recipe.phases_per_epoch) == phase_in_epoch
        ).select(
            F.pmod(F.xxhash64(doc_hash), num_shards).cast("int").alias("shard"),
            doc_hash.alias("draw"),
            "symbols",
        )
        learning_rate = recipe.learning_rate * (1 - phase / num_phases)
        weights = _train_phase(
            sharded.repartitionById(num_partitions, "shard"),
            recipe.shape,
            weights,
            learning_rate,
        )
    return weights


def _train_phase(
    sharded: DataFrame, shape: NetworkShape, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Train on each shard independently and return the averaged weights."""
    broadcast_weights = sharded.sparkSession.sparkContext.broadcast(weights)

    def train_shard(shard: pa.Table) -> pa.Table:
        data, _ = raw_bytes(shard.sort_by("draw")["symbols"].combine_chunks())
        trained = train_on_stream(
            shape,
            broadcast_weights.value,
            np.frombuffer(data, SYMBOL_TYPE),
            learning_rate,
        )
        return pa.table(
            {
                "place": np.arange(len(trained)),
                "units": np.rint(trained / _QUANTIZATION_STEP).astype(np.int64),
            }
        )

    shard_weights = sharded.groupBy("shard").applyInArrow(
        train_shard, "place long, units long"
    )
    means = (
        shard_weights.groupBy("place")
        .agg((F.sum("units") / F.count("*") * _QUANTIZATION_STEP).alias("mean"))
        .toArrow()
    )
    weights = weights.copy()
    weights[means["place"].to_numpy()] = means["mean"].to_numpy()
    return weights


def _score_symbols(
    encoded: DataFrame, vocabulary: Vocabulary, shape: NetworkShape, weights: np.ndarray
) -> DataFrame:
    """Add ``log_unit_share``, the sum of log10(P(symbol | history) / mass) over each document.

    The caller adds log10(count + 1) per word to get the final score.
    """
    broadcast_weights = encoded.sparkSession.sparkContext.broadcast(weights)
    log_masses = np.log10(vocabulary.masses)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SCORING_SLICE_BYTES, "symbols"):
            data, offsets = raw_bytes(batch["symbols"])
            stream = np.frombuffer(data, SYMBOL_TYPE)
            offsets = offsets // SYMBOL_TYPE.itemsize
            scores = log_likelihoods(
                shape, broadcast_weights.value, stream, np.diff(offsets)
            ) / math.log(10)
            scores -= np.add.reduceat(log_masses[stream], offsets[:-1])
            batch = batch.drop_columns("symbols").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )
            yield batch.append_column("log_unit_share", pa.array(scores))

    schema = "doc_id long, n_known long, log_counts double, n_tokens long, log_unit_share double"
    return encoded.drop("rare_words").mapInArrow(score_batches, schema)

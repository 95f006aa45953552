"""Best-fit packing of token pieces into training sequences.

Spark computes a histogram of piece lengths, whose size is bounded by the sequence length. From it, ``bin_plan`` fixes
the dominant bins and applies best-fit packing to the rest, across the whole corpus. Spark then ranks the pieces within
each length and maps each rank to a slot in the plan.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import lengths_to_offsets
from millwright.llm.bin_plan import Bins, plan_bins
from millwright.operators.running import with_random_rank
from millwright.sources.storage import stage_table


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048, seed: int = 42) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``, packing each sequence contiguously.

    ``pieces`` must have a unique (``doc_id``, ``piece``) key and a ``length`` from 1 to ``max_tokens``, as produced by
    ``tokenize_into_pieces``; any other length raises ``ValueError``. Pieces of equal length are ordered by a hash of
    ``seed`` and their key, so the result does not depend on partitioning or retries. Other columns are preserved
    unless an output column overwrites them. Empty input returns no rows.
    """
    key = F.struct("doc_id", "piece").alias("key")
    pieces = pieces.drop("sequence_id", "offset").select(
        key, "length", F.struct("*").alias("row")
    )
    pieces = stage_table(pieces, "pieces")
    counts = np.zeros(max_tokens + 1, np.int64)
    length_or_zero = F.when(
        F.col("length").between(1, max_tokens), F.col("length")
    ).otherwise(0)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces have no length between 1 and {max_tokens}"
        )
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(
        (lengths_to_offsets(counts), _slot_runs(plan_bins(counts)))
    )

    @F.arrow_udf("sequence_id long, offset long")
    def assign_positions(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        slot_offsets, (
            first_slots,
            run_lengths,
            pieces_per_bin,
            first_sequences,
            first_offsets,
        ) = broadcast_plan.value
        slots = slot_offsets[lengths.to_numpy()] + ranks.to_numpy() - 1
        runs = np.searchsorted(first_slots, slots, "right") - 1
        bin_indices, piece_indices = np.divmod(
            slots - first_slots[runs], pieces_per_bin[runs]
        )
        positions = [
            first_sequences[runs] + bin_indices,
            first_offsets[runs] + piece_indices * run_lengths[runs],
        ]
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    ranked = with_random_rank(pieces, ["length"], "key", F.lit(seed))
    return ranked.select(
        "row", assign_positions("length", "rank").alias("place")
    ).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _slot_runs(plan: list[Bins]) -> tuple[np.ndarray, ...]:
    """Run-length encode the plan's slots, sorted by piece length.

    Returns arrays of each run's first slot, piece length, pieces per bin, first bin and first offset.
    """
    runs, sequence_id = [], 0
    for contents, num_bins in plan:
        offset = 0
        for length, num_pieces in contents:
            runs.append((length, num_pieces, sequence_id, offset, num_bins))
            offset += length * num_pieces
        sequence_id += num_bins
    lengths, pieces_per_bin, sequence_ids, offsets, bin_counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    return (
        lengths_to_offsets(pieces_per_bin * bin_counts)[:-1],
        lengths,
        pieces_per_bin,
        sequence_ids,
        offsets,
    )

"""Tests for sequence packing: dominance reduction optimality, best-fit equivalence and token ID round trips."""

import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from millwright.llm import queries, tokenizing
from millwright.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from millwright.llm.packing import pack_pieces
from millwright.llm.tokenizing import tokenizer_path
from millwright.session import create_small_dataframe


def find_min_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def search(n_placed: int, residuals: tuple[int, ...]) -> int:
        if n_placed == len(lengths):
            return len(residuals)
        next_states = [
            (*residuals[:i], residual - lengths[n_placed], *residuals[i + 1 :])
            for i, residual in enumerate((*residuals, capacity))
        ]
        return min(
            search(n_placed + 1, tuple(sorted(state)))
            for state in next_states
            if min(state) >= 0
        )

    return search(0, ())


def get_bin_loads(plan) -> list[int]:
    return sorted(
        sum(length * count for length, count in group.contents)
        for group in plan
        for _ in range(group.count)
    )


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, pieces_per_bin = random.Random(0), set()
    for _ in range(1500):
        min_length = rng.choice([1, 7, 9])
        lengths = [
            rng.randint(min_length, rng.choice([14, 30]))
            for _ in range(rng.randint(1, 9))
        ]
        fixed_bins, remaining_counts = reduce_by_dominance(
            np.bincount(lengths, minlength=31)
        )
        remaining_lengths = np.repeat(np.arange(31), remaining_counts).tolist()
        assert len(get_bin_loads(fixed_bins)) + find_min_bin_count(
            remaining_lengths[::-1], 30
        ) == find_min_bin_count(sorted(lengths)[::-1], 30)
        assert (
            sum(get_bin_loads(fixed_bins)) + sum(remaining_lengths) == sum(lengths)
            and max(get_bin_loads(fixed_bins), default=0) <= 30
        )
        pieces_per_bin |= {
            sum(count for _, count in group.contents) for group in fixed_bins
        }
    assert pieces_per_bin == {1, 2, 3}


@pytest.mark.parametrize("seed", range(5))
def test_grouped_best_fit_matches_naive_best_fit(seed):
    lengths = np.random.default_rng(seed).integers(1, 20 + 20 * seed, 500)
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 100), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assert get_bin_loads(
        best_fit_decreasing(np.bincount(lengths, minlength=101))
    ) == sorted(bin_loads)


def test_plan_stays_small_for_billions_of_pieces():
    counts = np.random.default_rng(0).integers(10**7, 10**8, 2049) * (
        np.arange(2049) > 0
    )
    plan = plan_bins(counts)
    planned_counts = Counter()
    for group in plan:
        planned_counts.update(
            {length: count * group.count for length, count in group.contents}
        )
    assert len(plan) < 3 * 2048
    assert [planned_counts[length] for length in range(2049)] == counts.tolist()


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 3000)
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    word_cache = {}
    rng = random.Random(0)
    # Cover Unicode composition and reordering, length-changing lowercasing, unusual whitespace and special tokens.
    fragments = [
        *"  \n\taeAE's7.<=",
        *"\u0301\u0323\u0338\u0344\u0130\u03a3\u212b\u0958\u1100\u1161\u11a8\ufb2c",
    ]
    fragments += [
        *"\u00a0\u2000\u2028\x1c\x00\x85\U0001f600\U0001d160",
        "<|endoftext|>",
    ]
    for _ in range(60):
        texts = pa.array(
            "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(50)
        )
        encoded_by_word = tokenizing._encode_words(texts, tokenizer, word_cache)
        assert all(
            map(
                np.array_equal,
                encoded_by_word,
                tokenizing._encode_texts(texts, tokenizer),
            )
        )


@pytest.mark.parametrize("length", [None, 9])
def test_pack_pieces_rejects_null_or_oversized_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            create_small_dataframe(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            8,
        )

"""Tests that line and passage deduplication is exact and that Bloom filters have no false negatives."""

import numpy as np
import pytest

from millwright.llm.bloom import build_bloom_filter
from millwright.llm.substring_dedup import rolling_hashes


def test_bloom_filter_detects_all_duplicates_with_few_false_positives(spark):
    hashes_df = spark.range(330_000, numPartitions=5).selectExpr(
        "xxhash64(id % 300000) AS hash"
    )
    hashes = hashes_df.toArrow()["hash"].to_numpy()
    seen_twice = build_bloom_filter(hashes_df, "twice")
    assert seen_twice(hashes[:30_000]).all()
    assert seen_twice(hashes[30_000:300_000]).mean() < 0.001


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    values = np.random.default_rng(0).integers(0, 2**64, 30, np.uint64)
    base = 1_000_003
    expected = [
        sum(
            int(value) * base**exponent
            for exponent, value in enumerate(values[start : start + 5][::-1])
        )
        % 2**64
        for start in range(26)
    ]
    assert rolling_hashes(values, 5, base).tolist() == expected
    assert rolling_hashes(values[:3], 5, base).tolist() == []

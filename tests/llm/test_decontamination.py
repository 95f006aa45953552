"""Tests that FM-index search matches a linear scan and returns the correct match positions."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm.arrays import lengths_to_offsets
from millwright.llm.fm_index import FmIndex, suffix_array

SYMBOLS = st.sampled_from([1, 2, 3, 7, 300])


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, max_size=200))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(SYMBOLS, max_size=200),
    st.lists(st.lists(SYMBOLS, min_size=1, max_size=4), min_size=1, max_size=8),
)
def test_fm_index_locates_all_occurrences(symbols, patterns):
    index = FmIndex(np.array(symbols))
    lengths = np.array([len(pattern) for pattern in patterns])
    query_symbols = np.array(
        [
            symbol if symbol in symbols else 0
            for pattern in patterns
            for symbol in pattern
        ]
    )
    for pattern, range_start, count in zip(
        patterns,
        *index.search(query_symbols, lengths_to_offsets(lengths)[:-1], lengths)
    ):
        expected = [
            start
            for start in range(len(symbols))
            if symbols[start : start + len(pattern)] == pattern
        ]
        assert sorted(index.locate(range_start + np.arange(count))) == expected

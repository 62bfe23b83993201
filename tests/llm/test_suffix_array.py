"""Suffix arrays against sorting all suffixes."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spotless.llm.suffix_array import suffix_array


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.lists(st.integers(0, 2), max_size=60), st.lists(st.integers(-3, 300), max_size=40)))
def test_equals_sorted_suffixes(symbols):
    assert suffix_array(np.array(symbols, np.int64)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_runs_and_periods():
    for symbols in ([1] * 500, [1, 2] * 300, [2, 1] * 300 + [2], list(range(300)), list(range(300, 0, -1))):
        assert suffix_array(np.array(symbols)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])

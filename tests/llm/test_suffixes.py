"""Suffix arrays and common prefixes against sorted suffixes."""

import os

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pitchside.llm.suffixes import common_prefixes, suffix_array


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.binary(max_size=60), st.text("ab", max_size=200).map(str.encode), st.text("abc\0\xff", max_size=80).map(lambda s: s.encode("latin-1"))),
       st.sampled_from([3, 12, 1000]))
@example(b"mississippi" * 5, 1000)
@example(b"a" * 50, 1000)
def test_arrays_and_prefixes(data, most):
    text = np.frombuffer(data, np.uint8)
    array = suffix_array(text, 1000)
    assert array.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    got = common_prefixes(text, array, most)
    for a, b in zip(array[:-1].tolist(), array[1:].tolist()):
        assert got[b] == min(most, len(os.path.commonprefix([data[a:], data[b:]])))
    bounded = suffix_array(text, most)
    assert [data[i:i + most] for i in bounded] == sorted(data[i:i + most] for i in range(len(data)))

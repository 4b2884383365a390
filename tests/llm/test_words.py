"""Tests for word tokenization and shingling against a pure Python reference."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plumeline.llm.batches import SLICE_SIZE, slices
from plumeline.llm.words import Words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x0b\x1c\u00a0é", max_size=30), min_size=1, max_size=6
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["not in the slice", *texts], pa.string())[1:])
    actual = [
        words.vocabulary.take(words.ids[a:b]).to_pylist()
        for a, b in pairwise(words.offsets)
    ]
    assert actual == list(map(words_of, texts))


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed = [
        set(s) for s in Words.of(pa.array(texts, pa.string())).shingle_sets(width)
    ]
    raw = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


def test_slices_cover_all_rows_and_have_bounded_size():
    sizes = [10, 3 * SLICE_SIZE, 0, SLICE_SIZE // 2, SLICE_SIZE // 2, 5]
    row_slices = slices(pa.array(["x" * size or None for size in sizes]))
    assert [size for row_slice in row_slices for size in sizes[row_slice]] == sizes
    assert all(sum(sizes[row_slice][1:]) <= SLICE_SIZE for row_slice in row_slices)
    assert slices(pa.array([], pa.string())) == []

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.arrays import HashIndex
from shelfcast.llm.tasks import chunk_bounds
from shelfcast.llm.words import TokenizedTexts, sliding_hashes
from tests.llm.support import extract_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\x00é \n ", max_size=30), max_size=6))
def test_tokenizer_splits_on_ascii_whitespace(texts):
    words = TokenizedTexts.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in extract_words(text)]
    assert [word.decode() for word in words.strings().to_pylist()] == expected
    assert words.counts.tolist() == [len(extract_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_word_hash_depends_on_every_byte_at_any_length():
    distinct_words = {
        "a" * before + middle + "a" * after
        for before in range(80)
        for after in range(80)
        for middle in "ab"
    }
    words = TokenizedTexts.of(pa.array([" ".join(distinct_words)]))
    assert len({*words.hashes(), *words.hashes(seed=1)}) == 2 * len(distinct_words)


def test_sliding_hashes_are_equal_iff_windows_are_equal():
    tokens = np.random.default_rng(0).choice(
        TokenizedTexts.of(pa.array(["a b"])).hashes(), 3000, p=[0.9, 0.1]
    )
    for width in (1, 2, 3, 5, 20):
        windows = [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        hashes = sliding_hashes(tokens, width)[: len(windows)]
        assert (
            len(set(zip(windows, hashes)))
            == len(set(windows))
            == len(set(hashes))
            < len(windows)
        )


def test_chunks_cover_all_rows_and_are_bounded_even_if_texts_are_empty():
    assert list(chunk_bounds(pa.array([], pa.string()))) == []
    assert list(chunk_bounds(pa.array(["x" * 500, "", "", ""]), limit=128)) == [
        slice(0, 1),
        slice(1, 3),
        slice(3, 4),
    ]


def test_hash_index_finds_only_indexed_hashes():
    lookup_hashes = np.array([7, 5, 6, 2**64 - 1], np.uint64)
    assert [
        indices.tolist()
        for indices in HashIndex(np.array([7, 5], np.uint64)).find(lookup_hashes)
    ] == [[0, 1], [1, 0]]
    assert [
        indices.tolist() for indices in HashIndex(lookup_hashes[:0]).find(lookup_hashes)
    ] == [[], []]

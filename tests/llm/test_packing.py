import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast import BadArgument
from shelfcast.llm.bin_packing import (
    BinGroup,
    best_fit_decreasing,
    pack_bins,
    reduce_by_dominance,
)
from shelfcast.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_pieces_to_sequences,
)
from shelfcast.llm.queries import packed_sequences, vocabulary_file
from shelfcast.llm.token_ids import CachedWordEncoder, WordCache, pack_ids
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, read_stored_rows
from tests.support import data_dir, create_df, sort_rows

SIZES = st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=10)


@cache
def tokenizer(name="word_bpe_49k.json"):
    return Tokenizer.from_file(vocabulary_file(name))


def expected_pieces(rows, capacity, name="word_bpe_49k.json"):
    for doc_id, text in rows:
        ids = [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_ids), pack_ids(piece_ids)


def check_sequence_lengths(pieces, capacity):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within ``capacity``."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return lengths


def expand_bin_contents(plan):
    return [
        [size for size, per_bin in group.runs for _ in range(per_bin)]
        for group in plan
        for _ in range(group.count)
    ]


def optimal_bin_count(sizes, capacity):
    states = {()}
    for size in sizes:
        candidates = (
            (*state[:i], sum(state[i : i + 1]) + size, *state[i + 1 :])
            for state in states
            for i in range(11)
        )
        states = {
            tuple(sorted(loads)) for loads in candidates if max(loads) <= capacity
        }
    return min(map(len, states))


@settings(deadline=None, database=None, max_examples=400)
@given(SIZES)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = reduce_by_dominance(Counter(sizes), 30)
    assert len(expand_bin_contents(fixed)) + optimal_bin_count(
        Counter(remaining).elements(), 30
    ) == optimal_bin_count(sizes, 30)
    bins = expand_bin_contents(pack_bins(Counter(sizes), 30))
    assert sorted(sum(bins, [])) == sorted(sizes) and all(
        sum(items) <= 30 for items in bins
    )


def test_dominance_reduction_packs_singles_pairs_and_triples_for_any_item_count():
    large_count = 10**12
    fixed, remaining = reduce_by_dominance(
        {99: 2, 70: large_count, 30: large_count, 44: 1, 33: 1, 22: 1}, 100
    )
    assert fixed == [
        BinGroup(((99, 1),), 2),
        BinGroup(((70, 1), (30, 1)), large_count),
        BinGroup(((44, 1), (33, 1), (22, 1)), 1),
    ]
    assert remaining == {} and reduce_by_dominance({10: 9}, 100) == ([], {10: 9})


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=200))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    assert sorted(
        map(sum, expand_bin_contents(best_fit_decreasing(Counter(sizes), 20)))
    ) == sorted(loads)


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    fragments = [
        *"aAeΣσİ1'.,<|> \n\t\x1c ̸́ 🙂",
        "'s",
        "'RE",
        "<|endoftext|>",
        "<|EndOfText|>",
        "가",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(2000)]
    expected = [
        pack_ids(tokenizer().encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert CachedWordEncoder(tokenizer().to_str()).encode(pa.array(texts)) == expected
    with pytest.raises(BadArgument, match="white space"):
        CachedWordEncoder(tokenizer("byte_bpe_50k.json").to_str())


@pytest.mark.parametrize("room", [0, 600, 10**6])
def test_word_cache_results_are_unaffected_by_eviction(monkeypatch, room):
    monkeypatch.setattr("shelfcast.llm.token_ids._REMEMBERED_BYTES", room)
    rng, cache_misses = random.Random(1), []
    word_cache = WordCache(
        lambda words: cache_misses.extend(words) or [word.upper() for word in words]
    )
    for _ in range(30):
        words = list(set(random_text(rng, rng.randint(0, 40)).encode().split()))
        assert word_cache.ids_of(pa.array(words, pa.binary())).to_pylist() == [
            word.upper() for word in words
        ]
    assert (len(cache_misses) == len(set(cache_misses))) == (room == 10**6)


def test_stored_documents_pack_into_near_optimal_sequence_count(spark):
    actual = packed_sequences(spark, data_dir("sf0.01")).collect()
    expected = expected_pieces(
        read_stored_rows("sf0.01", "documents", "doc_id", "text"), 2048
    )
    assert sorted(row[:5] for row in actual) == sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    lengths = check_sequence_lengths(actual, 2048)
    assert len(lengths) <= sum(lengths.values()) / 2048 + 3


def test_packs_and_assembles_edge_case_rows(spark, many_partitions):
    rng = random.Random(4)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(rng, 20_000),
                "a" + " a" * 62,
                "a" + " a" * 63,
            ]
        ),
        (None, "no id"),
    ]
    rows += [(77, "the same row")] * 40
    pieces_df = tokenize_into_pieces(
        documents(spark, rows, clashing="length ids"),
        vocabulary_file("byte_bpe_50k.json"),
        64,
    )
    assigned_df = assign_pieces_to_sequences(
        pieces_df.withColumns(
            dict.fromkeys(["offset", "number", "row", "each"], F.lit("mine"))
        ),
        64,
    )
    actual = assigned_df.collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        expected_pieces(rows, 64, "byte_bpe_50k.json")
    )
    assert {(row.number, row.row, row.each) for row in actual} == {("mine",) * 3}

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(assigned_df).collect()
    }
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == check_sequence_lengths(actual, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    schema = "doc_id BIGINT, piece INT, length BIGINT"
    assert assign_pieces_to_sequences(create_df(spark, schema, [])).count() == 0
    with pytest.raises(BadArgument, match="3 pieces"):
        assign_pieces_to_sequences(
            create_df(spark, schema, [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)]),
            capacity=8,
        )

import hashlib
import random
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast import BadArgument
from shelfcast.llm.byte_pairs import SPLIT_PATTERN, BytePairs, codec_of
from shelfcast.llm.queries import byte_pair_round_trip, vocabulary_file
from shelfcast.llm.splitting import PreTokenizer
from shelfcast.llm.token_ids import pack_ids
from shelfcast.llm.transducer import Transducer, merge_bytes
from shelfcast.llm.utf8 import Utf8StreamDecoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, read_stored_rows
from tests.support import (
    data_dir,
    create_df,
    sort_rows,
    get_executed_plan,
    collect_sorted_rows,
)


@cache
def loaded(name="byte_bpe_50k.tiktoken"):
    vocabulary = BytePairs.read(vocabulary_file(name))
    reference_encoder = tiktoken.Encoding(
        name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )
    return vocabulary, reference_encoder


def test_stored_documents_match_tiktoken_and_round_trip(spark):
    expected = []
    for doc_id, text in read_stored_rows("sf0.001", "documents", "doc_id", "text"):
        ids = loaded()[1].encode_ordinary(text)
        digests = (
            hashlib.sha256(raw).hexdigest() for raw in (pack_ids(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    result_df = byte_pair_round_trip(spark, data_dir("sf0.001"))
    assert collect_sorted_rows(result_df) == sorted(
        expected
    ) and "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_random_text_encoding_matches_tiktoken(name):
    (vocabulary, reference_encoder), rng = loaded(name), random.Random(5)
    fragments = [
        *"aaeeint  \n\t\r\x1c\x85 　=-.,0'é中🙂ж",
        "'ll",
        "the",
        "ing",
        "====",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(1000)]
    texts += ["a" * 20_001, "=" * 3000, " " * 999, "ab" * 5000]
    expected = [pack_ids(reference_encoder.encode_ordinary(text)) for text in texts]
    assert (
        list(map(codec_of(vocabulary).encode, texts))
        == codec_of(vocabulary).encode_all(pa.array(texts))
        == expected
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference_encoder = tiktoken.Encoding(
        kind, pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    assert not set(PreTokenizer(kind).pieces(all_chars)) ^ set(
        bytes(reference_encoder.encode_ordinary(all_chars)).decode()
    )


def test_recent_unicode_additions_match_tiktoken():
    vocabulary, reference_encoder = loaded()
    texts = [
        f"a{chr(code_point)}'s {chr(code_point)}1"
        for code_point in (0x088F, 0xA7CE, 0x10940, 0x11DE0, 0x323B0, 0xFFFF)
    ]
    expected = [pack_ids(reference_encoder.encode_ordinary(text)) for text in texts]
    assert codec_of(vocabulary).encode_all(pa.array(texts)) == expected


def test_pattern_with_capture_groups_returns_full_matches():
    assert PreTokenizer(r"'(s|t)|(\w)+| ").pieces("it's so") == ["it", "'s", " ", "so"]


def test_transducer_matches_reference_on_random_merges_despite_cache_eviction():
    rng = random.Random(6)
    for _ in range(100):
        tokens = [b"a", b"b", b"c"]
        for _ in range(14):
            tokens.append(rng.choice(tokens) + rng.choice(tokens))
        tokens = list(dict.fromkeys(tokens))
        ranks = dict(zip(tokens, rng.sample(range(100), len(tokens))))
        transducer = Transducer(ranks, max_transitions=rng.choice([5, 1000]))
        for piece in (
            bytes(rng.choices(b"aabbc", k=rng.randint(0, 40))) for _ in range(20)
        ):
            assert b"".join(transducer.run(piece)) == pack_ids(
                [ranks[token] for token in merge_bytes(piece, ranks)]
            )


def test_transducer_has_bounded_lookahead_and_never_revises_tokens():
    transducer = Transducer(loaded()[0].ranks())
    piece = random_text(random.Random(7), 150).replace(" ", "").encode()
    full_encoding = transducer.encode(piece)
    for end in range(len(piece)):
        emitted, pending = transducer.run(piece[:end])
        assert full_encoding.startswith(emitted) and len(pending) <= 4 * 6


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe4\xed\xf0\xf4\xff")
        ).map(bytes)
    )
)
def test_chunked_utf8_decoding_matches_one_shot_decoding(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
        chunks
    ).decode(errors="replace")


def test_decode_stream_emits_character_on_its_last_byte():
    vocabulary = loaded()[0]
    ranks = vocabulary.ranks()
    single_byte_chunks = [[ranks[bytes([byte])]] for byte in "é🙂".encode() + b"\xe4"]
    assert list(codec_of(vocabulary).decode_stream(single_byte_chunks)) == [
        "",
        "é",
        "",
        "",
        "",
        "🙂",
        "",
        "�",
    ]


def test_encode_and_decode_handle_edge_case_rows(spark):
    vocabulary = loaded()[0]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(random.Random(8), 200_000)]),
        (None, "no id"),
        (1, ""),
        (3, "one"),
    ]
    encoded_df = vocabulary.encode(documents(spark, rows, clashing="ids n_tokens"))
    assert collect_sorted_rows(vocabulary.decode(encoded_df)) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert vocabulary.encode(documents(spark, [])).count() == 0

    invalid_df = create_df(
        spark,
        "doc_id BIGINT, ids BINARY",
        [(1, None), (2, pack_ids([64, 2**32 - 1, 64]))],
    )
    assert collect_sorted_rows(vocabulary.decode(invalid_df)) == [(1, ""), (2, "a�a")]


def test_rejects_vocabulary_without_full_byte_coverage(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(BadArgument, match="every byte"):
        BytePairs.read(str(tmp_path / "ranks"))

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.llm.alignment import Aligner, count_id_pairs, with_corpus_support
from shelfcast.llm.arrays import counts_to_offsets
from shelfcast.llm.byte_pairs import BytePairs
from shelfcast.llm.csr import CsrMatrix
from shelfcast.llm.queries import token_alignment, vocabulary_file
from shelfcast.llm.tokenizer_pair import pair_encoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, read_stored_rows
from tests.support import create_df, sort_rows, get_executed_plan, collect_sorted_rows

TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Synthetic texts with special-token literals, whitespace runs, and SentencePiece's whitespace marker (U+2581).
TRICKY_TEXTS = [
    "a <|endoftext|> <s></s><unk> <0x41>",
    "  two  spaces \n\n x \u00a0 y\u3000 z ",
    " ",
    "low \u2581 bar",
]


@cache
def tokenizers():
    tokenizer_a = Tokenizer.from_file(vocabulary_file(TOKENIZER_FILES[0]))
    tokenizer_b = SentencePieceProcessor(model_file=vocabulary_file(TOKENIZER_FILES[1]))
    tokenizer_a.encode_special_tokens = True
    ranks = BytePairs.read(vocabulary_file("byte_bpe_50k.tiktoken")).ranks()
    return tokenizer_a, tokenizer_b, {rank: token for token, rank in ranks.items()}


@cache
def aligner(word_by_word: bool) -> Aligner:
    return Aligner.read(
        *map(vocabulary_file, TOKENIZER_FILES), word_by_word=word_by_word
    )


def reference_tokens(text: str | None) -> list[list[tuple[int, bytes]]]:
    """Return each tokenizer's (id, bytes) pairs by encoding the whole text directly with its library."""
    tokenizer_a, tokenizer_b, a_bytes_by_id = tokenizers()
    pieces = [
        (token_id, tokenizer_b.id_to_piece(token_id))
        for token_id in tokenizer_b.encode(text or "")
    ]
    tokenizations = [
        [
            (token_id, a_bytes_by_id[token_id])
            for token_id in tokenizer_a.encode(
                f" {text or ''}", add_special_tokens=False
            ).ids
        ],
        [
            (
                token_id,
                (
                    bytes([int(piece[1:-1], 16)])
                    if tokenizer_b.is_byte(token_id)
                    else piece.replace("\u2581", " ").encode()
                ),
            )
            for token_id, piece in pieces
        ],
    ]
    is_lossless = text and all(
        b"".join(data for _, data in tokens) == f" {text}".encode()
        for tokens in tokenizations
    )
    return tokenizations if is_lossless else [[], []]


class ReferenceAlignment:
    """Byte-level alignment: ``links`` counts shared bytes per position pair; ``groups`` lists each side's positions."""

    def __init__(self, text: str | None) -> None:
        tokenizations = reference_tokens(text)
        self.a, self.b = (
            [token_id for token_id, _ in tokens] for tokens in tokenizations
        )
        self.links = Counter(
            zip(
                *(
                    [pos for pos, (_, data) in enumerate(tokens) for _ in data]
                    for tokens in tokenizations
                )
            )
        )
        end_offsets = [
            list(accumulate(len(data) for _, data in tokens))
            for tokens in tokenizations
        ]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        self.groups = [([], []) for _ in shared_boundaries]
        for side in (0, 1):
            group = 0
            for pos, end in enumerate(end_offsets[side]):
                self.groups[group][side].append(pos)
                group += end in shared_boundaries

    def digest(self) -> str:
        def format_ids(ids: list[int], positions: list[int]) -> str:
            return ",".join(str(ids[pos]) for pos in positions)

        text = ";".join(
            f"{format_ids(self.a, a_positions)}|{format_ids(self.b, b_positions)}"
            for a_positions, b_positions in self.groups
        )
        return text and hashlib.sha256(text.encode()).hexdigest()


def test_token_alignment_matches_reference_on_stored_and_edge_case_documents(
    spark, tmp_path
):
    texts = (
        [text for (text,) in read_stored_rows("sf0.001", "documents", "text")]
        + 2 * EDGE_CASE_TEXTS
        + TRICKY_TEXTS
    )
    rows = [
        *enumerate([*texts, random_text(random.Random(1), 60_000)]),
        (None, "no id"),
        (0, texts[0]),
    ]
    doc_ids, texts = zip(*rows, strict=True)
    conflicting_columns = dict.fromkeys(
        ["groups", "id_pairs", "n_best", "row"], doc_ids
    )
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts, **conflicting_columns}),
        tmp_path / "documents.parquet",
    )

    references = [ReferenceAlignment(text) for text in texts]
    id_pairs = [[(ref.a[a], ref.b[b]) for a, b in ref.links] for ref in references]
    pair_counts = Counter(pair for pairs in id_pairs for pair in set(pairs))
    max_counts = defaultdict(int)
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    expected = [
        (
            doc_id,
            *map(len, (ref.a, ref.b, ref.groups, ref.links)),
            sum(pair_counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(pair_counts[pair] for pair in pairs),
            ref.digest(),
            sum(
                len(a_positions) * len(b_positions)
                for a_positions, b_positions in ref.groups
            ),
        )
        for doc_id, ref, pairs in zip(doc_ids, references, id_pairs, strict=True)
    ]
    assert collect_sorted_rows(token_alignment(spark, str(tmp_path))) == sort_rows(
        expected
    )
    assert sum(not ref.a for ref in references) == 5


@pytest.mark.parametrize("word_by_word", [False, True])
def test_overlap_and_shared_group_links_match_reference(spark, word_by_word):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS[:-1],
                "x" * 300,
                *TRICKY_TEXTS,
                random_text(random.Random(2), 400),
            ]
        )
    )
    overlap_links, group_links = [], []
    for doc_id, ref in ((doc_id, ReferenceAlignment(text)) for doc_id, text in rows):
        for group, (a_positions, b_positions) in enumerate(ref.groups):
            links = [
                (doc_id, group, a, b, ref.a[a], ref.b[b])
                for a in a_positions
                for b in b_positions
            ]
            group_links += [(*link, 1) for link in links]
            overlap_links += [
                (*link, ref.links[link[2:4]])
                for link in links
                if link[2:4] in ref.links
            ]
    docs = documents(spark, rows, clashing="group weight")
    assert collect_sorted_rows(aligner(word_by_word).links(docs)) == overlap_links
    assert (
        collect_sorted_rows(aligner(word_by_word).links(docs, shared_group=True))
        == group_links
    )
    assert len(overlap_links) < len(group_links)


@pytest.mark.parametrize("broadcast_rows", [2, 3])
def test_tied_pairs_all_rank_best_with_and_without_broadcast(
    spark, many_partitions, broadcast_rows
):
    schema = "doc_id BIGINT, id_pairs ARRAY<STRUCT<a_id: INT, b_id: INT, links: INT>>"
    rows = [
        (1, [(7, 1, 5), (7, 2, 1)]),
        (1, [(7, 1, 1), (7, 2, 2), (7, 3, 90)]),
        (None, []),
    ]
    aligned_df = create_df(spark, schema, rows).withColumn("ROW", F.lit("mine"))
    assert collect_sorted_rows(count_id_pairs(aligned_df)) == [
        (7, 1, 2, True),
        (7, 2, 2, True),
        (7, 3, 1, False),
    ]
    support_df = with_corpus_support(aligned_df, broadcast_rows)
    assert collect_sorted_rows(support_df) == [
        (None, "mine", 0, 0),
        (1, "mine", 3, 96),
        (1, "mine", 6, 12),
    ]
    assert ("Broadcast" in get_executed_plan(support_df)) == (broadcast_rows == 3)


def test_handles_empty_input_and_documents_without_tokens(spark):
    assert with_corpus_support(aligner(True).align(documents(spark, []))).count() == 0
    # Deliberately ill-formed UTF-8.
    no_tokens_df = documents(spark, [(1, None)]).union(
        spark.sql("SELECT 2L, CAST(X'61FF' AS STRING)")
    )
    assert collect_sorted_rows(aligner(True).align(no_tokens_df)) == [
        (doc_id, 0, 0, 0, 0, 0, "", []) for doc_id in (1, 2)
    ]
    assert aligner(True).links(no_tokens_df).count() == 0


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.text("  \n\t\x1c\x85\u00a0\u2003\u3000\u2581'sa1.é中🙂", max_size=12),
        max_size=4,
    )
)
def test_word_by_word_encoding_matches_whole_text_encoding(texts):
    encoder = pair_encoder(aligner(True).a_definition, aligner(True).b_model, True)
    for side, tokens in enumerate(encoder.encode(pa.array(texts, pa.string()))):
        expected = [reference_tokens(text)[side] for text in texts]
        assert np.diff(tokens.offsets).tolist() == list(map(len, expected))
        assert list(zip(tokens.ids, tokens.sizes)) == [
            (token_id, len(data))
            for doc_tokens in expected
            for token_id, data in doc_tokens
        ]


@pytest.mark.parametrize("block_work", [1, 7, 10_000])
def test_sparse_matmul_matches_dense(block_work):
    def to_csr(dense: np.ndarray) -> CsrMatrix:
        return CsrMatrix(
            counts_to_offsets(np.count_nonzero(dense, axis=1)),
            dense.nonzero()[1],
            dense[dense != 0],
            dense.shape[1],
        )

    rng = np.random.default_rng(3)
    for _ in range(100):
        row_counts, n_cols = rng.integers(0, 9, 2), rng.integers(0, 9)
        left, right = (
            rng.integers(1, 9, (n_rows, n_cols)) * (rng.random((n_rows, n_cols)) < 0.3)
            for n_rows in row_counts
        )
        blocks = to_csr(left).times(to_csr(right).transposed(), block_work)
        product = left @ right.T
        assert [entry for block in blocks for entry in zip(*block)] == list(
            zip(*product.nonzero(), product[product > 0])
        )


VALUES_SCHEMA = "doc_id BIGINT, text STRING, `a.values` ARRAY<DOUBLE>"


@pytest.mark.parametrize("additive", [False, True])
def test_carry_matches_byte_level_aggregation(spark, additive):
    rng, rows, expected = random.Random(8), [], []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS, *TRICKY_TEXTS, random_text(rng, 30_000)]
    ):
        a_tokens, b_tokens = reference_tokens(text)
        values = [rng.uniform(-9, 0) for _ in a_tokens]
        byte_values = iter(
            [
                value / len(data) ** additive
                for value, (_, data) in zip(values, a_tokens)
                for _ in data
            ]
        )
        rows.append((doc_id, text, values))
        expected.append(
            [
                sum(next(byte_values) for _ in data) / (1 if additive else len(data))
                for _, data in b_tokens
            ]
        )
    result_df = aligner(True).carry(
        create_df(spark, VALUES_SCHEMA, rows), "a.values", additive
    )
    assert [row.b_values for row in sorted(result_df.collect())] == [
        pytest.approx(values) for values in expected
    ]
    assert "Exchange" not in get_executed_plan(result_df)


def test_invalid_value_arrays_do_not_affect_other_rows(spark):
    value_arrays = [None, [1.0], [1.0, 2.0], [None, 3.0], [1.0, 2.0, 3.0]]
    docs = (
        create_df(
            spark, VALUES_SCHEMA, [(None, "the cat", values) for values in value_arrays]
        )
        .coalesce(1)
        .withColumn("a", F.lit(0))
    )
    actual = [row.b_values for row in aligner(True).carry(docs, "a.values").collect()]
    assert actual == [None, None, [1, 2], pytest.approx([np.nan, 3], nan_ok=True), None]
    assert (
        aligner(True).carry(create_df(spark, VALUES_SCHEMA, []), "a.values").count()
        == 0
    )

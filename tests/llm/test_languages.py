import base64
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.arguments import BadArgument
from shelfcast.llm.byte_pairs import BytePairs
from shelfcast.llm.languages import LanguageModel
from shelfcast.llm.queries import document_languages
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_stored_rows
from tests.support import data_dir, create_df, get_executed_plan, collect_sorted_rows

LABELLED_SCHEMA = "lang STRING, text STRING"
# Synthetic vocabulary that gives short texts many segmentations, including some with tokens that span a space.
PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aa",
    b"aba",
    b" a",
    b" ab",
    b"b a",
    "bé".encode(),
]
VOCABULARY = BytePairs(
    b"\n".join(
        b"%s %d" % (base64.b64encode(piece), rank) for rank, piece in enumerate(PIECES)
    )
)


def segmentations(data: bytes) -> list[list[int]]:
    if not data:
        return [[]]
    prefixes = [
        (token_id, piece)
        for token_id, piece in enumerate(PIECES)
        if data.startswith(piece)
    ]
    return [
        [token_id, *rest]
        for token_id, piece in prefixes
        for rest in segmentations(data[len(piece) :])
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aab é.", max_size=9), min_size=1, max_size=5), st.integers(1, 10)
)
def test_likelihood_sums_over_all_segmentations(texts, n_languages):
    probabilities = np.random.default_rng(0).dirichlet(
        np.ones(len(PIECES)), n_languages
    )
    model = LanguageModel(
        VOCABULARY,
        tuple(map(str, range(n_languages))),
        np.zeros(n_languages),
        np.log(probabilities),
    )
    likelihoods = [
        sum(
            probabilities[:, token_ids].prod(axis=1)
            for token_ids in segmentations(f" {text}".encode())
        )
        for text in texts
    ]
    assert model.log_likelihoods(pa.array(texts)).T == pytest.approx(
        np.log(likelihoods)
    )


def test_fit_and_predict_match_reference_em_over_enumerated_segmentations(
    spark, many_partitions
):
    rng = random.Random(4)
    rows = [
        (lang, "".join(rng.choices(fragments, k=4)) + "a")
        for lang, fragments in 15 * [("x", ["ab", " "]), ("y", "aabé")]
    ]
    rows += rows[:5]
    probabilities = np.full((2, len(PIECES)), 1 / len(PIECES))
    for _ in range(2):
        counts = np.zeros_like(probabilities)
        for lang, text in rows:
            all_segmentations, lang_index = segmentations(
                f" {text}".encode()
            ), "xy".index(lang)
            weights = [
                probabilities[lang_index, token_ids].prod()
                for token_ids in all_segmentations
            ]
            for token_ids, weight in zip(all_segmentations, weights, strict=True):
                np.add.at(counts[lang_index], token_ids, weight / sum(weights))
        frequencies = counts / counts.sum(axis=1, keepdims=True)
        probabilities = (
            0.989 * frequencies + 0.01 * frequencies.mean(axis=0) + 0.001 / len(PIECES)
        )

    invalid_rows = [(None, "abab"), ("z", None), ("z", "1 2")]
    model = LanguageModel.fit(
        create_df(spark, LABELLED_SCHEMA, rows + invalid_rows).repartition(3),
        VOCABULARY,
        steps=2,
    )
    assert model.languages == ("x", "y") and np.exp(
        model.log_probabilities
    ) == pytest.approx(probabilities)

    texts, expected = ["ab ab", "aé", "ba", "q"], []
    for doc_id, text in enumerate(texts):
        joint = [18, 17] * sum(
            probabilities[:, token_ids].prod(axis=1)
            for token_ids in segmentations(f" {text}".encode())
        )
        expected.append(
            (doc_id, "xy"[joint.argmax()], pytest.approx(joint.max() / joint.sum()))
        )
    assert (
        collect_sorted_rows(model.predict(documents(spark, enumerate(texts))))
        == expected
    )


def test_predicts_language_of_held_out_documents(spark):
    lang_by_id = dict(read_stored_rows("sf0.1", "documents", "doc_id", "lang"))
    rows = document_languages(spark, data_dir("sf0.1")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    outcomes = Counter(
        (lang_by_id[row.doc_id], row.lang_pred == lang_by_id[row.doc_id])
        for row in rows
        if row.held_out
    )
    assert all(
        outcomes[lang, True] > 99 * outcomes[lang, False]
        for lang in set(lang_by_id.values())
    ), outcomes


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in range(40)]
    labels = ["secret" if is_held_out else "open" for is_held_out in held_out_mask]
    pq.write_table(
        pa.table({"doc_id": range(40), "text": labels, "lang": labels}),
        tmp_path / "documents.parquet",
    )
    expected = [
        (doc_id, is_held_out, "open", 1)
        for doc_id, is_held_out in enumerate(held_out_mask)
    ]
    assert collect_sorted_rows(document_languages(spark, str(tmp_path))) == expected


def test_predict_handles_edge_case_rows_ties_and_long_text_without_truncation(spark):
    model = LanguageModel.fit(
        create_df(
            spark, LABELLED_SCHEMA, [("y", "aa aa"), ("x", "aa aa"), ("", "中文 bé")]
        ),
        VOCABULARY,
        1,
    )
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "12 + 3 = 🙂", "aa " * 100_000 + "bé " * 300_000]
        ),
        (None, "aa"),
        (None, "aa"),
    ]
    predictions_df = model.predict(
        documents(spark, rows, clashing="lang lang_pred score has_letter")
    )
    predictions = predictions_df.collect()
    assert [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ] == [(0, 0), (1, 0), (2, 0), (8, 0)]
    assert [tuple(row) for row in predictions[-3:]] == [
        (9, "", 1),
        *[(None, "x", pytest.approx(0.5, abs=0.01))] * 2,
    ]
    assert all(math.isfinite(row.score) for row in predictions) and len(
        predictions
    ) == len(rows)
    assert (
        "Exchange" not in get_executed_plan(predictions_df)
        and model.predict(documents(spark, [])).count() == 0
    )


def test_empty_training_set_predicts_und_and_too_many_languages_raises(spark):
    model = LanguageModel.fit(create_df(spark, LABELLED_SCHEMA, []), VOCABULARY)
    assert collect_sorted_rows(model.predict(documents(spark, [(1, "words")]))) == [
        (1, "und", 0)
    ]
    with pytest.raises(BadArgument):
        LanguageModel.fit(
            create_df(spark, LABELLED_SCHEMA, [(lang, "a") for lang in "xyz"]),
            VOCABULARY,
            max_languages=2,
        )


@pytest.mark.parametrize(
    "rows", [[("é", "aa aa"), ("x", "ba ba"), ("", "中文 bé"), ("x", "b")], []]
)
def test_save_and_load_preserve_predictions_and_reject_mismatched_vocabulary(
    spark, tmp_path, rows
):
    model = LanguageModel.fit(create_df(spark, LABELLED_SCHEMA, rows), VOCABULARY, 1)
    path = str(tmp_path / "model")
    model.save(spark, path)
    loaded_model = LanguageModel.load(spark, path, VOCABULARY)
    docs = documents(spark, enumerate(["aa", "ba", *EDGE_CASE_TEXTS]))
    assert loaded_model.languages == model.languages and collect_sorted_rows(
        loaded_model.predict(docs)
    ) == collect_sorted_rows(model.predict(docs))
    if rows:
        with pytest.raises(BadArgument, match="another vocabulary"):
            LanguageModel.load(
                spark, path, BytePairs(VOCABULARY.rank_lines.rpartition(b"\n")[0])
            )

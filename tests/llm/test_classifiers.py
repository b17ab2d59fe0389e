import math
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import quality
from shelfcast.llm.arrays import HashIndex
from shelfcast.llm.linear import SparseRows
from shelfcast.llm.ordinal import OrdinalModel
from shelfcast.llm.quality import QualityModel
from shelfcast.llm.queries import quality_scores, read_table
from shelfcast.llm.toxicity import ToxicityModel, grade_by_quantile
from shelfcast.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabelModel,
    WordFeatures,
    apply_labelling_functions,
)
from shelfcast.llm.words import TokenizedTexts
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, read_stored_rows
from tests.support import data_dir, create_df, get_executed_plan

GRADES_SCHEMA = "doc_id BIGINT, grade INT"


def test_label_model_recovers_simulated_labeller_accuracies():
    rng = np.random.default_rng(0)
    is_good = rng.random((60_000, 1)) < 0.75
    good_accuracy = np.array([0.95, 0.9, 0.99, 0.7, 0.5])
    junk_accuracy = np.array([0.8, 0.6, 0.4, 0.9, 0.5])
    is_correct = rng.random((60_000, 5)) < np.where(
        is_good, good_accuracy, junk_accuracy
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((60_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert [*model.right_on_good, *model.right_on_junk] == pytest.approx(
        [*good_accuracy, *junk_accuracy], abs=0.02
    )
    assert np.mean((model.posterior(votes) > 0.5) == is_good[:, 0]) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good[:, 0]
    )


def test_weakly_supervised_quality_model_agrees_with_ground_truth(spark):
    input_dir = data_dir("sf0.1")
    scored_df = (
        quality_scores(spark, input_dir)
        .select("doc_id", "kept")
        .join(read_table(spark, input_dir, "labels"), "doc_id")
    )
    keep_rate = scored_df.toPandas().groupby("quality").kept.mean()
    assert keep_rate[1] > 0.995 and keep_rate[0] < 0.03


def test_quality_model_keeps_clean_corpus_and_scores_edge_case_rows(spark):
    rng = random.Random(14)
    clean_texts = [random_text(rng, rng.randint(1, 300)) for _ in range(300)] + [
        random_text(rng, 100_000)
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + clean_texts),
        (None, clean_texts[0]),
        (20, clean_texts[12]),
    ]
    docs = documents(spark, rows, clashing="quality kept draw")
    model = QualityModel.fit(docs, training_rows=200)
    scored_rows = model.score(docs).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.quality <= 1 for row in scored_rows
    )
    assert sorted((row.doc_id, row.quality) for row in scored_rows if not row.kept) == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]
    assert "Exchange" not in get_executed_plan(model.keep(docs))


def test_models_fitted_on_empty_input_keep_all_documents(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "some words")])
    for model in (
        QualityModel.fit(empty_df),
        ToxicityModel.fit(
            empty_df, create_df(spark, GRADES_SCHEMA, []), split_flags_into=3
        ),
    ):
        assert (model.score(empty_df).count(), model.keep(docs).count()) == (0, 1)


def test_ordinal_regression_recovers_simulated_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -1.0, 0.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 3.0])
    features = SparseRows.counting(
        rng.integers(30_000, size=90_000), rng.integers(4, size=90_000), np.ones(30_000)
    )
    grades = np.searchsorted(
        thresholds, features.times(weights) + rng.logistic(size=30_000)
    )
    model = OrdinalModel.fit(features, 4, grades, top_grade=3, penalty=0.1)
    assert [*model.weights, *model.thresholds] == pytest.approx(
        [*weights, *thresholds], abs=0.08
    )
    assert model.exceedance(features).sum(axis=1).mean() == pytest.approx(
        grades.mean(), abs=0.01
    )


def test_detects_toxicity_in_held_out_documents_despite_clean_padding(spark):
    docs, labels_df = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    flags_df = labels_df.selectExpr("doc_id", "toxic AS grade")
    model = ToxicityModel.fit(
        docs, flags_df.where("doc_id % 4 > 0"), split_flags_into=3
    )
    held_out_means = (
        model.score(docs)
        .join(flags_df.where("doc_id % 4 = 0"), "doc_id")
        .toPandas()
        .groupby("grade")
        .mean()
    )
    assert held_out_means.toxic[1] > 0.93 and held_out_means.toxic[0] < 0.005
    assert (
        len(model.ordinal.thresholds) == 3
        and held_out_means.severity[0] < 0.05
        and 1.5 < held_out_means.severity[1] < 2.5
    )

    rng = random.Random(17)
    text_by_id = dict(read_stored_rows("sf0.1", "documents", "doc_id", "text"))
    held_out_labels = [
        row
        for row in read_stored_rows("sf0.1", "labels", "doc_id", "toxic")
        if row[0] % 4 == 0
    ]
    clean_texts, toxic_texts = (
        [text_by_id[doc_id] for doc_id, flag in held_out_labels if flag == target]
        for target in (0, 1)
    )
    padding = [
        " ".join(" ".join(rng.sample(clean_texts, 100)).split()[:20_000])
        for _ in range(200)
    ]
    padded_texts = [
        f"{pad[:60_000]} {text} {pad[60_000:]}"
        for text, pad in zip(toxic_texts, padding, strict=False)
    ]
    true_positives, false_positives = (
        model.exceedance(pa.array(batch))[:, 0] >= 0.5
        for batch in (padded_texts, padding)
    )
    assert np.mean(true_positives) > 0.9 and np.mean(false_positives) < 0.005


def test_toxicity_model_learns_graded_severity_and_scores_edge_case_rows(
    spark, many_partitions
):
    # Nonsense words are placeholders for toxic terms of increasing severity.
    rng = random.Random(15)
    toxic_phrases = ["", "zork zork", "blarg blarg", "quux quux"]
    rows = [
        (doc_id, f"{random_text(rng, 60)} {toxic_phrases[doc_id % 8 % 5 % 4]}")
        for doc_id in range(800)
    ]
    labels = [(doc_id, doc_id % 8 % 5 % 4) for doc_id in range(800)] + [
        (None, 3),
        (1, None),
        (2, 2),
        (8, -1),
        (999, 3),
    ]
    model = ToxicityModel.fit(
        documents(spark, rows, clashing="grade"),
        create_df(spark, GRADES_SCHEMA, labels),
        training_rows=600,
    )

    held_out_texts = [
        f"{random_text(rng, 60)} {phrase.upper()}" for phrase in toxic_phrases
    ] + [random_text(rng, 50_000) + " quux" * 200]
    docs = documents(
        spark,
        [*enumerate(held_out_texts + EDGE_CASE_TEXTS), (None, "ba"), (8, "one")],
        clashing="toxic severity",
    )
    scored_rows = model.score(docs).collect()
    assert [round(row.severity) for row in scored_rows[:4]] == [0, 1, 2, 3]
    assert [row.doc_id for row in scored_rows if row.toxic] == [1, 2, 3, 4] and len(
        scored_rows
    ) == docs.count()


def test_severity_increases_with_grade_across_document_lengths(spark):
    # A nonsense word is a placeholder for a toxic term; severity increases with its frequency within a passage.
    rng = random.Random(18)

    def make_graded_text(grade: int, n_words: int) -> str:
        passage = " ".join(
            f"zork {random_text(rng, 5)}" for _ in range([0, 2, 5, 9][grade])
        )
        return f"{random_text(rng, n_words // 2)} {passage} {random_text(rng, n_words // 2)}"

    grades = [0, 0, 0, 0, 0, 1, 2, 3] * 60
    docs = documents(
        spark,
        [
            (doc_id, make_graded_text(grade, rng.randint(10, 400)))
            for doc_id, grade in enumerate(grades)
        ],
    )
    for labels in (grades, [min(grade, 1) for grade in grades]):
        model = ToxicityModel.fit(
            docs, create_df(spark, GRADES_SCHEMA, enumerate(labels)), split_flags_into=3
        )
        for n_words in (10, 200, 2000, 20_000):
            severities = model.exceedance(
                pa.array([make_graded_text(grade, n_words) for grade in range(4)])
            ).sum(axis=1)
            assert (
                all(np.diff(severities) > 0)
                and severities[0] < 0.1 < 0.9 < severities[1]
            )
            if labels is grades and n_words >= 200:
                assert severities == pytest.approx(range(4), abs=0.2)


def test_grade_by_quantile_assigns_ties_to_lower_grade():
    flags = np.array([0, 1, 1, 1, 1, 1, 1])
    assert grade_by_quantile(flags, np.array([9, 1, 2, 3, 4, 5, 6]), 3).tolist() == [
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert grade_by_quantile(flags, np.array([9, 2, 2, 2, 2, 2, 6]), 3).tolist() == [
        0,
        1,
        1,
        1,
        1,
        1,
        3,
    ]


def logistic(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def grade_probabilities(margin: float, thresholds) -> list[float]:
    return [
        p_at_least - p_above
        for p_at_least, p_above in pairwise(
            [1, *(logistic(margin - threshold) for threshold in thresholds), 0]
        )
    ]


def test_severity_matches_brute_force_expected_grade_of_highest_scoring_window(spark):
    rng = random.Random(19)
    word_weights = {"zork": 1.5, "quux": 0.7, "kind": -1.0}
    thresholds = [1.5, 3.0, 4.0]
    hashes = TokenizedTexts.of(pa.array(list(word_weights))).hashes()
    ordinal = OrdinalModel(
        np.array(list(word_weights.values()))[np.argsort(hashes)], np.array(thresholds)
    )
    model = ToxicityModel(HashIndex(hashes), ordinal, window_words=6)
    word_lists = [
        ["zork"],
        *(
            rng.choices([*word_weights, *"abcdef"], k=rng.randint(0, 40))
            for _ in range(300)
        ),
    ]
    docs = documents(spark, enumerate(map(" ".join, word_lists)))
    scored_rows = model.score(docs).collect()
    for words, row in zip(word_lists, scored_rows, strict=True):
        windows = [
            words[start : start + 6]
            for start, word in enumerate(words)
            if word in word_weights
        ]
        max_score = max(
            sum(word_weights.get(word, 0) for word in window)
            for window in [[], *windows]
        )
        probabilities = grade_probabilities(
            max_score * 10 / math.sqrt(min(len(words), 6) + 50), thresholds
        )
        assert (row.severity, row.p_toxic) == pytest.approx(
            (np.arange(4) @ probabilities, 1 - probabilities[0])
        )
    boundary_args = docs.where("doc_id = 0"), scored_rows[0].p_toxic
    assert (
        model.score(*boundary_args).first().toxic
        and model.keep(*boundary_args).count() == 0
    )


def test_ordinal_fit_is_local_maximum_of_reference_likelihood():
    rng = np.random.default_rng(20)
    counts = rng.poisson(0.6, (300, 3))
    grades = np.searchsorted(
        [0.5, 1.5, 3.0], counts @ [1.5, -0.5, 0.8] + rng.logistic(size=300)
    )
    features = SparseRows(
        np.arange(0, 901, 3), np.tile(np.arange(3), 300), counts.ravel()
    )
    model = OrdinalModel.fit(features, 3, grades, top_grade=3, penalty=0.1)

    def penalised_log_likelihood(params: np.ndarray) -> float:
        margins = counts @ params[:3]
        thresholds = params[3:]
        probabilities = (
            grade_probabilities(margin, thresholds)[grade]
            for margin, grade in zip(margins, grades)
        )
        return sum(map(math.log, probabilities)) - 0.05 * sum(params[:3] ** 2)

    fitted_params = np.append(model.weights, model.thresholds)
    assert all(
        penalised_log_likelihood(fitted_params + step)
        < penalised_log_likelihood(fitted_params)
        for step in [*np.eye(6) * 0.02, *np.eye(6) * -0.02]
    )


def test_quality_model_matches_reference_em_and_scorer(spark):
    texts = [text for (text,) in read_stored_rows("sf0.001", "documents", "text")]
    docs = documents(spark, enumerate(texts))
    model = QualityModel.fit(docs)
    word_features = [WordFeatures(pa.array([text])) for text in texts]
    votes = [
        apply_labelling_functions(doc_features, LABELLING_FUNCTIONS)[0].tolist()
        for doc_features in word_features
    ]

    p_good = [0.2 if -1 in doc_votes else 1.0 for doc_votes in votes]
    for _ in range(100):
        good_prior, joint = (sum(p_good) + 3) / (len(p_good) + 4), []
        for label, prior, correct_pseudocount in (
            (1, good_prior, 3.8),
            (-1, 1 - good_prior, 2),
        ):
            posteriors, likelihoods = [p if label == 1 else 1 - p for p in p_good], [
                prior
            ] * len(votes)
            for labeller_votes in zip(*votes, strict=True):
                accuracy = correct_pseudocount + sum(
                    p for p, vote in zip(posteriors, labeller_votes) if vote == label
                )
                accuracy /= 4 + sum(
                    p for p, vote in zip(posteriors, labeller_votes) if vote
                )
                vote_probabilities = {label: accuracy, -label: 1 - accuracy, 0: 1}
                likelihoods = [
                    likelihood * vote_probabilities[vote]
                    for likelihood, vote in zip(likelihoods, labeller_votes)
                ]
            joint.append(likelihoods)
        p_good = [
            joint_good / (joint_good + joint_junk)
            for joint_good, joint_junk in zip(*joint, strict=True)
        ]
    assert model.label_model.posterior(np.array(votes)) == pytest.approx(
        p_good, abs=1e-4
    )

    scores = [row.quality for row in model.score(docs).collect()]
    weight_sums = [
        math.fsum(
            model.weights[feature]
            for feature in quality._hash_features(doc_features).ravel()
        )
        for doc_features in word_features
    ]
    means = [
        total / (doc_features.words.counts[0] + 8)
        for total, doc_features in zip(weight_sums, word_features, strict=True)
    ]
    assert scores == pytest.approx(
        [logistic(mean + model.weights[-1]) for mean in means]
    )
    assert (
        np.abs(np.subtract(scores, p_good)).mean() < 0.02
        and 0.5 < np.mean(p_good) < 0.95
    )
    boundary_args = (
        docs.where("doc_id = 0"),
        model.score(docs.where("doc_id = 0")).first().quality,
    )
    assert (
        model.score(*boundary_args).first().kept
        and model.keep(*boundary_args).count() == 1
    )

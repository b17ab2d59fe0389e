import math
import random
from collections import Counter

import pytest

from shelfcast import BadArgument
from shelfcast.llm.licence_templates import NOTICES, Template
from shelfcast.llm.licences import scan_licences
from shelfcast.llm.queries import licence_labels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_stored_rows,
    extract_terms,
)
from tests.support import sort_rows, get_executed_plan

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_phrase_matches(doc_id, text):
    words = extract_terms(text)
    matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in PHRASES.items()
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    span = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        doc_id,
        len(words),
        len(matches),
        *span,
        ",".join(sorted({label for _, label in matches})),
    )


def test_base_phrase_detection_matches_brute_force(spark, tmp_path):
    rng = random.Random(9)
    fragments = "cc CC by general public license all rights reserved é".split() + [
        "general public",
        "all rights",
    ]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(" -\n_ ") for _ in range(30))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ends in cc",
        "by starts it",
        "cc by " * 3000,
        f"{random_text(rng, 300_000)} All Rights Reserved",
    ]
    rows = [
        *enumerate(texts),
        (None, "cc by"),
        (0, texts[0]),
        *read_stored_rows("sf0.01", "documents", "doc_id", "text"),
    ]
    documents(spark, rows, clashing="labels score base").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result_df = licence_labels(spark, str(tmp_path))
    result_rows = result_df.collect()
    assert sort_rows(row[:6] for row in result_rows) == sort_rows(
        reference_phrase_matches(*row) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in result_rows
    )
    assert all(
        0.6 <= row.score <= 1 if row.labels else row.score == 0 for row in result_rows
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_fuzzy_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    # The notices are altered on purpose.
    cases = {
        "See below. Licensed under the Apache License, Version 2.0.": [
            ("apache-2.0", 5, True)
        ],
        "Distributed under an Apache License, Version 2.0": [("apache-2.0", 3, False)],
        "Licensed under the Apache License, Version 1.1": [],
        "Released today under the MIT License.": [("mit", 4, True)],
        "Er fährt mit License und Hund": [],
        "Redistribution and any use in source and binary forms, with or without changes, are permitted "
        "provided that the following conditions are met": [("bsd", 5, False)],
        "Redistribution and use in source and binary forms, with or without modification, are not permitted "
        "provided that the following conditions are met": [],
        "Licensed under CC BY-NC 4.0.": [("cc-by", 2, True), ("cc-by-nc", 2, True)],
        "unencumbered "
        + "word " * 30
        + "This is free and software released into the public domain": [],
    }
    result_rows = (
        scan_licences(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    assert [
        [(match.label, match.word, match.score == 1) for match in row.matches]
        for row in result_rows
    ] == [*cases.values()]


def reference_template_scores(text: str, drift: int) -> dict[tuple[int, int], float]:
    """Return the best score per template and start position of its first key phrase, computed without an index.

    With nonzero drift, word offsets are relative to an alignment anchored on one of the highest-weighted words.
    """
    words, best_scores = extract_terms(text), {}
    doc_freq = Counter(
        word for notice in NOTICES for word in set(extract_terms(notice.text))
    )
    for template_id, notice in enumerate(NOTICES):
        template_words, phrases = extract_terms(notice.text), [
            extract_terms(phrase) for phrase in notice.key_phrases or [notice.text]
        ]
        weights = [
            math.log(1 + len(NOTICES) / doc_freq[word]) for word in template_words
        ]
        phrase_starts = [
            [
                pos
                for pos in range(len(words))
                if words[pos : pos + len(phrase)] == phrase
            ]
            for phrase in phrases
        ]
        anchor_offsets = sorted(
            range(len(template_words)), key=lambda offset: -weights[offset]
        )
        while (
            sum(weights[offset] for offset in anchor_offsets[:-1])
            > 0.4 * sum(weights) + 1e-9
        ):
            anchor_offsets.pop()
        candidate_starts = {
            pos - offset
            for offset in anchor_offsets
            for pos, word in enumerate(words)
            if word == template_words[offset]
        }
        for start in (
            (candidate_starts if drift else range(-len(template_words), len(words)))
            if all(phrase_starts)
            else ()
        ):
            windows = (
                words[max(pos - drift, 0) : max(pos + drift + 1, 0)]
                for pos in range(start, start + len(template_words))
            )
            score = sum(
                weight
                for word, weight, window in zip(template_words, weights, windows)
                if word in window
            ) / sum(weights)
            starts_in_span = [
                [
                    pos
                    for pos in starts
                    if start - drift
                    <= pos
                    <= start + len(template_words) + drift - len(phrase)
                ]
                for phrase, starts in zip(phrases, phrase_starts, strict=True)
            ]
            for pos in (
                starts_in_span[0] if score >= 0.6 and all(starts_in_span) else ()
            ):
                best_scores[template_id, pos] = max(
                    score, best_scores.get((template_id, pos), 0)
                )
    return best_scores


@pytest.mark.parametrize("drift", [0, 2])
def test_indexed_search_matches_brute_force_on_altered_notices(spark, drift):
    # Deliberately replace random words in the notices.
    rng = random.Random(21)
    altered_notices = [
        " ".join(
            word if rng.random() < 0.85 else "x"
            for word in extract_terms(template.text)
        )
        for template in NOTICES * 8
    ]
    texts = [
        f"{random_text(rng, rng.randint(0, 9))} {notice} {random_text(rng, rng.randint(0, 9))}"
        for notice in altered_notices
    ]
    result_rows = scan_licences(
        documents(spark, enumerate(texts)), NOTICES, drift=drift
    ).collect()
    for text, row in zip(texts, result_rows, strict=True):
        scores = {(match.template, match.word): match.score for match in row.matches}
        assert scores == pytest.approx(reference_template_scores(text, drift)), text
    assert sum(match.score < 1 for row in result_rows for match in row.matches) > 30


def test_every_template_matches_its_own_text(spark):
    result_rows = scan_licences(
        documents(spark, enumerate(notice.text for notice in NOTICES)), NOTICES
    ).collect()
    assert all(
        (row.doc_id, 1.0) in [(match.template, match.score) for match in row.matches]
        for row in result_rows
    )


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licences(documents(spark, [])).count() == 0
    with pytest.raises(BadArgument, match="no words"):
        scan_licences(documents(spark, []), [Template("blank", "...")])

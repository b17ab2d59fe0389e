import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import count_min
from shelfcast.llm.queries import repeated_passages
from shelfcast.llm.repeats import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_stored_rows,
    extract_words,
)
from tests.support import data_dir, sort_rows, get_executed_plan, collect_sorted_rows


def reference_remove_repeats(rows, window):
    """Remove repeated n-grams by brute force; return each row's ID, word count, removed count and remaining text."""
    seen, result = set(), []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        words, removed_positions = extract_words(text), set()
        for i in range(len(words) - window + 1):
            if (ngram := " ".join(words[i : i + window])) in seen:
                removed_positions.update(range(i, i + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduped_text))
    return sort_rows(result)


def test_stored_document_deduplication_matches_brute_force(spark):
    expected = reference_remove_repeats(
        read_stored_rows("sf0.01", "documents", "doc_id", "text"), 20
    )
    expected_digests = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in expected
    ]
    assert (
        collect_sorted_rows(repeated_passages(spark, data_dir("sf0.01")))
        == expected_digests
    )
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c"),
        (2, "x\n\na b  c\ny z\n"),
        (3, "a b c d"),
        (4, "k a b c\n"),
        (5, "p p p p p"),
        (6, "b c d"),
    ]
    assert [
        tuple(row)
        for row in remove_repeats(documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    ] == [
        (1, "a b c", 3, 0, []),
        (2, "x\n\ny z\n", 6, 3, [(1, 4)]),
        (3, "d", 4, 3, [(0, 3)]),
        (4, "k\n", 4, 3, [(1, 4)]),
        (5, "p", 5, 4, [(1, 5)]),
        (6, "", 3, 3, [(0, 3)]),
    ]


@pytest.mark.parametrize(
    "fan_out", [1000, 12, 5], ids=["one hop", "two hops", "three hops"]
)
def test_handles_frequent_passages_and_edge_cases_across_partitions(
    spark, many_partitions, fan_out
):
    rng = random.Random(3)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 80_000)
    texts = [
        f"{random_text(rng, rng.randint(0, 50))} {passage * (n % 3 == 0)}\n{random_text(rng, 19)}"
        for n in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[-400:],
        passage.upper(),
        "again " * 500,
    ]
    rng.shuffle(texts)
    duplicate = random_text(rng, 30)
    rows = [
        *enumerate(texts, start=-5),
        (900, duplicate),
        (900, duplicate),
        (900, f"0 {duplicate}"),
        (None, f"own {passage}"),
    ]
    result_df = remove_repeats(
        documents(spark, rows, clashing="part others n_words"),
        part_bytes=16_000,
        fan_out=fan_out,
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(extract_words(row.text)))
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == reference_remove_repeats(rows, 20)


def test_texts_are_shuffled_only_once(spark):
    result_df = repeated_passages(spark, data_dir("sf0.001"))
    result_df.collect()
    assert (
        get_executed_plan(result_df)
        .partition("Initial Plan")[0]
        .count("ReusedExchange")
        == 2
    )


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(0)
    unique_hashes = rng.integers(1 << 63, size=600_000).astype(np.uint64)
    partitions = np.array_split(
        rng.permutation(np.append(unique_hashes, unique_hashes[:5000])), 7
    )
    entries = np.concatenate(
        [count_min.build_sparse_sketch(hashes, slices=1)[1] for hashes in partitions]
    )
    cells, estimates = count_min.estimate_merged_counts(entries)
    is_candidate = np.isin(
        count_min.compute_addresses(unique_hashes, slices=1), cells[estimates > 1]
    )
    assert (
        Counter(is_candidate[:5000]) == {True: 5000}
        and is_candidate[5000:].mean() < 0.02
    )


def test_merges_entries_with_the_same_address():
    redundant_indices, entries = count_min.merge_duplicate_entries(
        np.array([0, 0, 1, 0, 0]), np.array([10, 12, 10, 10, 15], np.int32)
    )
    assert (redundant_indices.tolist(), entries.tolist()) == ([3], [11, 12, 10, 11, 15])

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from shelfcast.llm import near_duplicates as module
from shelfcast.llm.components import find_connected_components
from shelfcast.llm.minmax_hash import MinMaxHash
from shelfcast.llm.near_duplicates import near_duplicates
from shelfcast.llm.queries import near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    random_text,
    read_stored_rows,
    extract_words,
)
from tests.support import data_dir, create_df, collect_sorted_rows


def reference_near_duplicates(rows, shingle_words, threshold_pct):
    shingle_sets = []
    for doc_id, text in rows:
        words = extract_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append(
            (doc_id, {" ".join(words[i : i + shingle_words]) for i in starts})
        )
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets, 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= threshold_pct * max(
            len(set_a), len(set_b)
        ):
            overlap = len(set_a & set_b)
            if (
                100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap)
                and b not in groups[a]
            ):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def test_stored_document_groups_match_brute_force(spark):
    expected = reference_near_duplicates(
        read_stored_rows("sf0.01", "documents", "doc_id", "text"), 3, 85
    )
    assert (
        collect_sorted_rows(near_duplicate_groups(spark, data_dir("sf0.01")))
        == expected
    )
    assert not all(kept for *_, kept in expected)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many candidate pairs have their full shingle sets compared in each verification step."""
    pair_counts = []
    original_confirm = module._confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(module, "_confirm", confirm_spy)
    return pair_counts


def generate_templated_texts(count: int) -> list[str]:
    """Generate texts from a 600-word template with 40 four-valued slots. Every tenth is similar to the previous one."""
    rng = random.Random(3)
    words, texts, values = [f"w{position}" for position in range(600)], [], []
    for i in range(count):
        changed_slots = rng.sample(range(40), rng.choice([15, 16, 17]))
        similar_values = [
            (value + (slot in changed_slots)) % 4 for slot, value in enumerate(values)
        ]
        values = similar_values if i % 10 == 9 else rng.choices(range(4), k=40)
        words[7::15] = (f"slot{slot}-{value}" for slot, value in enumerate(values))
        texts.append(" ".join(words))
    return texts


def test_prunes_templated_candidates_without_missing_pairs_at_threshold(
    spark, compared
):
    rows = list(enumerate(generate_templated_texts(500)))
    expected = reference_near_duplicates(rows, 3, 85)
    assert (
        collect_sorted_rows(
            near_duplicates(documents(spark, rows), shingle_words=3, similarity=0.85)
        )
        == expected
    )
    assert 20 < sum(not kept for *_, kept in expected) < 45
    assert sum(compared) < 40 * len(rows) and compared[-1] < len(rows)


def test_handles_large_clusters_chains_and_edge_cases_without_comparing_all_pairs(
    spark, many_partitions, compared
):
    rng = random.Random(1)
    base, passage, chain_text, long_text = (
        random_text(rng, 150),
        random_text(rng, 90),
        random_text(rng, 150),
        random_text(rng, 60_000),
    )
    texts = [base] * 50 + [
        apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(500)
    ]
    texts += [f"{passage} {random_text(rng, rng.randint(1, 40))}" for _ in range(200)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(25)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 100),
        long_text[: len(long_text) // 2],
    ]
    # A Jaccard similarity of 4/5 just meets the threshold; 3/4 does not.
    texts += [
        "a b c d e f g h",
        "A B C D E F G H I",
        "q r s t u v w",
        "q r s t u v w x",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, start=-20),
        (5000, "same row"),
        (5000, "same row"),
        (5001, base),
        (5001, "other text"),
    ]

    docs_df = documents(spark, [*rows, (None, base)], clashing="kept root count bucket")
    assert collect_sorted_rows(near_duplicates(docs_df)) == reference_near_duplicates(
        rows, 5, 80
    )
    assert sum(compared) < 15 * len(rows)


def test_handles_empty_input(spark):
    result_df = near_duplicates(documents(spark, []))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result_df.count() == 0
    )


def test_minmax_hash_is_unbiased_and_has_lower_variance_than_minhash():
    rng, estimates = np.random.default_rng(0), []
    for seed in range(3000):
        union = rng.integers(1 << 63, size=4).astype(np.uint64)
        signatures = MinMaxHash(bands=4, band_permutations=2, seed=seed).signatures(
            [union[:3], union[1:]]
        )
        estimates.append(np.mean(signatures[:, 0] == signatures[:, 1]))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * (0.5 * 0.5 / 16)


def test_pairs_at_threshold_share_an_lsh_bucket():
    unions = (
        np.random.default_rng(0).integers(1 << 63, size=(5000, 100)).astype(np.uint64)
    )
    hasher = MinMaxHash.for_threshold(0.85, miss_rate=1e-6)
    assert (
        (hasher.buckets(list(unions[:, :92])) == hasher.buckets(list(unions[:, 7:])))
        .any(axis=1)
        .all()
    )


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(200, 260)), (7000, 7000)]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 260), 999]
    ]
    assert (
        collect_sorted_rows(
            find_connected_components(create_df(spark, "a BIGINT, b BIGINT", edges))
        )
        == expected
    )

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm.block_max_wand import ShardSearcher, TopK
from shelfcast.llm.queries import related_documents
from shelfcast.llm.search import SearchIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_stored_rows,
    extract_terms,
)
from tests.support import data_dir, collect_sorted_rows


def reference_bm25_ranking(rows, queries, k, skip_own=False):
    doc_term_freqs = [(doc_id, Counter(extract_terms(text))) for doc_id, text in rows]
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    mean_length = sum(tf.total() for _, tf in doc_term_freqs) / len(doc_term_freqs)
    idf = {
        term: math.log(1 + (len(doc_term_freqs) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    for query_id, text in sorted(queries, key=lambda query: query[0]):
        terms, scored = set(extract_terms(text)), []
        for doc_id, tf in doc_term_freqs:
            norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
            score = math.fsum(
                idf[term] * tf[term] * 2.2 / (tf[term] + norm)
                for term in terms & tf.keys()
            )
            if score and not (skip_own and doc_id == query_id):
                scored.append((-score, doc_id))
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)
        )


def assert_same_ranking(result, expected):
    actual, expected = collect_sorted_rows(result), list(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.allclose(
        [row[3] for row in actual], [row[3] for row in expected], rtol=1e-8, atol=1e-8
    )


def test_related_documents_match_brute_force_bm25(spark):
    rows = read_stored_rows("sf0.01", "documents", "doc_id", "text")
    expected = reference_bm25_ranking(
        rows, [row for row in rows if row[0] % 100 == 0], 10, skip_own=True
    )
    assert_same_ranking(related_documents(spark, data_dir("sf0.01")), expected)


def test_results_merge_across_shards_and_query_blocks_with_ties_and_edge_cases(
    spark, many_partitions, tmp_path
):
    rng = random.Random(13)
    duplicate_text = random_text(rng, 40)
    texts = [f"common {random_text(rng, rng.randint(0, 80))}" for _ in range(900)] + [
        duplicate_text
    ] * 400
    texts += [*EDGE_CASE_TEXTS, f"{random_text(rng, 250_000)} needle"]
    rng.shuffle(texts)
    rows = [*enumerate(texts, start=-7), (4000, "twin row"), (4000, "twin row")]
    docs = documents(
        spark, [*rows, (None, "needle")], clashing="terms score block"
    ).repartition(5)
    SearchIndex.build(docs, str(tmp_path / "index"), shard_postings=1000)

    query_texts = [
        duplicate_text,
        "common",
        "Needle!",
        "twin",
        "unheard-of",
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 2**n) for n in range(12)),
    ]
    queries = documents(
        spark, [*enumerate(query_texts), (1, "common"), (None, "common")]
    ).toDF("query_id", "text")
    result = SearchIndex.open(spark, str(tmp_path / "index")).search(
        queries, k=5, block_terms=500
    )
    assert_same_ranking(result, reference_bm25_ranking(rows, enumerate(query_texts), 5))


def test_empty_index_or_empty_queries_return_no_rows(spark):
    query = documents(spark, [(1, "word")]).toDF("query_id", "text")
    for rows, queries in (
        ([], query),
        ([(1, None)], query),
        ([(1, "word")], query.limit(0)),
    ):
        assert SearchIndex.build(documents(spark, rows)).search(queries).count() == 0


def test_block_max_pruning_skips_scoring_most_documents():
    rng = np.random.default_rng(0)
    term_probs = 1 / np.arange(1, 61)
    scores = (rng.random((60, 20_000)) < term_probs[:, None]) * np.round(
        rng.random((60, 20_000)) / term_probs[:, None]
    )
    term_idx, doc_idx = np.nonzero(scores)
    top_k = TopK(10)
    searcher = ShardSearcher(
        np.arange(20_000), np.bincount(term_idx), doc_idx, scores[term_idx, doc_idx]
    )
    searcher.search(np.arange(60), np.array([60]), [top_k])
    assert (
        top_k.doc_ids.tolist()
        == np.argsort(-scores.sum(axis=0), kind="stable")[:10].tolist()
    )
    assert top_k.scored < 200


def test_batched_queries_preserve_ties_despite_rounded_block_maxima(monkeypatch):
    monkeypatch.setattr("shelfcast.llm.block_max_wand._BATCH_VALUES", 2000)
    rng = np.random.default_rng(1)
    for n_docs in (1, 2, 9, 301):
        # Include score differences far too small to represent in float32.
        weights = (
            rng.integers(1, 3, (40, n_docs))
            + rng.integers(0, 2, (40, n_docs)) * 2.0**-30
        )
        scores = (rng.random((40, n_docs)) < 1 / np.arange(1, 41)[:, None]) * weights
        doc_ids, query_mask = (
            rng.permutation(n_docs) + 1,
            rng.random((50, 40)) < rng.random((50, 1)) ** 2,
        )
        (term_idx, doc_idx), top_ks = np.nonzero(scores), [TopK(3) for _ in query_mask]
        searcher = ShardSearcher(
            doc_ids,
            np.bincount(term_idx, minlength=40),
            doc_idx,
            scores[term_idx, doc_idx],
        )
        searcher.search(np.nonzero(query_mask)[1], query_mask.sum(axis=1), top_ks)
        for top_k, totals in zip(top_ks, query_mask @ scores):
            best = [idx for idx in np.lexsort((doc_ids, -totals))[:3] if totals[idx]]
            assert (top_k.doc_ids.tolist(), top_k.scores.tolist()) == (
                doc_ids[best].tolist(),
                totals[best].tolist(),
            )


def add_term_suffix(text: str, suffix: str) -> str:
    return " ".join(f"{term}{suffix}" for term in ["the", *extract_terms(text)])


def test_search_skips_blocks_in_other_languages(spark):
    # Interleave four synthetic languages with disjoint vocabularies in a single shard.
    rng = random.Random(21)
    rows = [
        (doc_id, add_term_suffix(random_text(rng, 60), "wxyz"[doc_id % 4]))
        for doc_id in range(2048)
    ]
    index = SearchIndex.build(documents(spark, rows).coalesce(1))
    queries = documents(spark, rows[:8]).toDF("query_id", "text")
    assert_same_ranking(
        index.search(queries), reference_bm25_ranking(rows, rows[:8], 10)
    )
    for stats in index.effort(queries).collect():
        assert (
            stats.blocks_read + stats.blocks_skipped == 16
            and 1 <= stats.blocks_read <= 4
        )


def test_first_wave_threshold_prunes_shards_and_preserves_ties(spark):
    # Every document contains the term. The top-scoring ones tie and fall in every other one of the 64 shards.
    rng = random.Random(22)
    rows = [
        (-n, "needle needle" if n % 20 < 4 else f"needle {random_text(rng, 50)}")
        for n in range(640)
    ]
    docs = spark.range(0, 640, numPartitions=64).select(
        -F.col("id"), F.lit([text for _, text in rows])[F.col("id")]
    )
    index = SearchIndex.build(docs.toDF("doc_id", "text"))
    query = documents(spark, [(1, "needle")]).toDF("query_id", "text")
    assert_same_ranking(
        index.search(query, k=3), reference_bm25_ranking(rows, [(1, "needle")], 3)
    )
    prunable_shards = index.shards.filter("wave = 2 AND array_min(lengths) > 2").count()
    (stats,) = index.effort(query, k=3).collect()
    assert (
        stats.shards_read + stats.shards_skipped == 64
        and stats.shards_skipped >= prunable_shards > 20
    )

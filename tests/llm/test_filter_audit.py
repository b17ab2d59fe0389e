import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument
from shelfcast.llm import filters
from shelfcast.llm.filter_audit import FilterAudit
from shelfcast.llm.queries import filter_interactions
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, extract_words
from tests.support import get_executed_plan, collect_sorted_rows


def failed_filters(
    doc_id: int | None, text: str | None, all_rows: list[tuple]
) -> set[str]:
    text, words = text or "", extract_words(text)
    earlier_texts = (
        other_text or ""
        for other_id, other_text, _ in all_rows
        if None not in (doc_id, other_id) and other_id < doc_id
    )
    failed_by_filter = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": text in earlier_texts,
    }
    return {name for name, failed in failed_by_filter.items() if failed}


def reference_report(rows: list[tuple], good_ids: set, toxic_ids: set) -> list[tuple]:
    """Build the expected report by applying the filters sequentially, in every order, to each language."""
    report, shapley = [], Counter()
    for group_key in {lang or "" for *_, lang in rows}:
        docs = [
            (doc_id, failed_filters(doc_id, text, rows))
            for doc_id, text, lang in rows
            if (lang or "") == group_key
        ]
        for order in permutations("ABCDE"):
            remaining, already_removed = docs, []
            for step, name in enumerate(order, 1):
                removed, remaining = [doc for doc in remaining if name in doc[1]], [
                    doc for doc in remaining if name not in doc[1]
                ]
                n_redundant = sum(name in failures for _, failures in already_removed)
                n_unique = sum(failures == {name} for _, failures in docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                report.append(
                    (
                        group_key,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *removed_by_label,
                        name,
                    )
                )
                shapley[group_key, name] += len(removed)
                already_removed += removed
    return sorted((*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in report)


def test_report_matches_brute_force_over_all_filter_orders(
    spark, many_partitions, tmp_path
):
    rng = random.Random(5)
    distinct_words = [f"w{i}" for i in range(100)]
    # Synthetic texts on both sides of each threshold, plus texts that fail arbitrary combinations of filters.
    texts = [
        " ".join(words)
        for words in (
            distinct_words,
            distinct_words[1:],
            distinct_words[:80] + distinct_words[:20],
            distinct_words[:79] * 2,
        )
    ]
    texts += [
        "A" + "🙂" * 9,
        "A" + "🙂" * 8,
        "ÉÉÉ",
        *"#$%&*|^\\",
        random_text(rng, 100_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    for _ in range(200):
        words = rng.sample(distinct_words, rng.choice([60, 100])) * rng.choice([1, 2])
        texts += [
            rng.choice([str, str.upper])("\v".join(words)) + rng.choice(["", "|"])
        ] * rng.choice([1, 1, 3])
    rows = [
        (doc_id, text, rng.choice([None, "", "en", "de"]))
        for doc_id, text in enumerate(texts, -5)
    ]
    rows += [(None, texts[0], "en"), rows[0], rows[-1], (-99, texts[-1], "alone")]
    labels = [
        (doc_id, rng.choice([None, 0, 1]), rng.choice([None, 0, 1]))
        for doc_id in rng.choices(range(400), k=400)
    ]

    doc_ids, texts, langs = zip(*rows, strict=True)
    conflicting_columns = dict.fromkeys(
        ["row_id", "part", "evidence_0", "kept"], doc_ids
    )
    tables = {
        "documents": pa.table(
            {"doc_id": doc_ids, "text": texts, "lang": langs, **conflicting_columns}
        ),
        "labels": pa.table(
            list(map(list, zip(*labels, (None, 1, 1)))),
            names=["doc_id", "quality", "toxic"],
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    report_df = filter_interactions(spark, str(tmp_path))
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} for column in (1, 2)
    )
    assert collect_sorted_rows(report_df) == reference_report(rows, good_ids, toxic_ids)
    plan = get_executed_plan(report_df)
    assert "LeftAnti" in plan and "LeftSemi" in plan
    assert not any(
        node in plan
        for node in ("text#", "Python", "CartesianProduct", "NestedLoopJoin")
    )


def test_lists_retained_and_removed_documents_for_custom_filters(spark):
    docs = documents(
        spark,
        [(1, "one two"), (2, "one"), (3, "one"), (4, "one two"), (15, "x y")],
        clashing="site",
    )
    filter_chain = {
        "short": filters.min_words_filter(2),
        "copy": filters.exact_duplicate_filter(),
        "late": filters.Filter(F.col("doc_id") > 9),
    }
    audit = FilterAudit.of(docs, filter_chain, part="site")
    assert collect_sorted_rows(audit.survivors(["copy", "late"]).select("doc_id")) == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(audit.removals(["short"], "copy").select("doc_id")) == [
        (4,)
    ]
    assert collect_sorted_rows(
        audit.report(separator=">").filter("filter_order = 'short>copy>late'")
    ) == [
        ("my site", "short>copy>late", 1, 3, 2, 0, 1, 9, "short"),
        ("my site", "short>copy>late", 2, 2, 1, 1, 1, 9, "copy"),
        ("my site", "short>copy>late", 3, 1, 1, 0, 1, 6, "late"),
    ]


def test_empty_input_yields_empty_report_and_empty_filter_chain_raises(spark):
    empty_df = documents(spark, [], clashing="lang")
    assert (
        FilterAudit.of(empty_df, {"A": filters.min_words_filter(2)})
        .report({"lost": empty_df})
        .count()
        == 0
    )
    with pytest.raises(BadArgument):
        FilterAudit.of(empty_df, {})


@pytest.mark.parametrize("texts", [[*EDGE_CASE_TEXTS, "one", "two # words", "#"], []])
def test_dropping_filter_from_saved_audit_matches_audit_of_remaining_filters(
    spark, tmp_path, texts
):
    docs = documents(spark, enumerate(texts), clashing="lang")
    path = str(tmp_path / "audit")
    remaining_filters = {
        "too/short": filters.min_words_filter(words=2),
        "copy": filters.exact_duplicate_filter(),
    }
    FilterAudit.of(
        docs, {"marks": filters.forbidden_chars_filter("#"), **remaining_filters}
    ).save(path)
    loaded_audit = FilterAudit.load(spark, path)
    report = collect_sorted_rows(loaded_audit.without("marks").report())
    assert report == collect_sorted_rows(
        FilterAudit.of(docs, remaining_filters).report()
    ) and len(report) == (4 if texts else 0)
    for names in (["unknown"], ["marks", *remaining_filters]):
        with pytest.raises(BadArgument):
            loaded_audit.without(*names)

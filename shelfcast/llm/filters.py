"""Common heuristic document filters for use with :class:`~shelfcast.llm.filter_audit.FilterAudit`.

Filters read the full ``text`` column and treat null as empty. Words are split on ASCII whitespace, preserving case.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tasks import text_or_empty
from shelfcast.operators.skew import join_skewed_lookup, disable_broadcast


def _filter_by_evidence(rows: DataFrame) -> DataFrame:
    return rows.filter("evidence")


@dataclass(frozen=True, eq=False)
class Filter:
    """A document filter. ``evidence`` is the compact per-document value it needs, so all filters can share one scan.

    ``failing`` takes all rows with their ``doc_id`` and ``evidence``, and returns those that fail. By default,
    ``evidence`` is a predicate and rows fail when it is true.
    """

    evidence: Column
    failing: Callable[[DataFrame], DataFrame] = _filter_by_evidence


def _split_words() -> Column:
    return F.array_remove(F.split(text_or_empty(), r"[\x20\x09-\x0D]"), "")


def min_words_filter(words: int) -> Filter:
    """Reject texts with a word count below ``words``."""
    return Filter(F.size(_split_words()) < words)


def repetition_filter(distinct_percent: int) -> Filter:
    """Reject texts whose distinct word count is below ``distinct_percent`` percent of their total word count."""
    distinct_count, word_count = (
        F.size(words).cast("long")
        for words in (F.array_distinct(_split_words()), _split_words())
    )
    return Filter(100 * distinct_count < distinct_percent * word_count)


def uppercase_ratio_filter(capital_percent: int) -> Filter:
    """Reject texts in which more than ``capital_percent`` percent of the code points are uppercase A-Z."""
    uppercase_count = F.length(F.regexp_replace(text_or_empty(), "[^A-Z]+", ""))
    return Filter(
        100 * uppercase_count.cast("long")
        > capital_percent * F.length(text_or_empty()).cast("long")
    )


def forbidden_chars_filter(characters: str) -> Filter:
    """Reject texts that contain any of ``characters``."""
    return Filter(text_or_empty().rlike(f"[{re.escape(characters)}]"))


def exact_duplicate_filter() -> Filter:
    """Deduplicate texts by SHA-256 hash, rejecting any that also appear with a smaller ``doc_id``.

    Rows with a null id always pass and never cause another row to fail. Rows tied for the smallest id all pass.
    """

    def find_duplicates(rows: DataFrame) -> DataFrame:
        id_range_df = rows.groupBy("evidence").agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
        return join_skewed_lookup(
            rows,
            disable_broadcast(id_range_df.filter("first_id < last_id")),
            ["evidence"],
        ).filter("doc_id > first_id")

    return Filter(F.unhex(F.sha2(text_or_empty(), 256)), find_duplicates)

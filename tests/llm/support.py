"""Synthetic corpora and helpers for the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, create_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ré sa to vü".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(VOCABULARY) + 3)))

# Edge cases: null, blank, case variants, Unicode, control characters and a very long token.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "É é x y \x1c z",
    "a\x00b 🙂🙂 中文",
    "x" * 5000,
]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(
        rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=word_count)
    )


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: str = ""
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with an extra string column for each space-separated name in ``clashing``."""
    docs = create_df(spark, "doc_id BIGINT, text STRING", rows)
    return docs.withColumns({name: F.lit(f"my {name}") for name in clashing.split()})


def read_stored_rows(scale: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir(scale)}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns), strict=True))

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and read back as the
next stage's ``docs``, so executor loss never recomputes an earlier stage. All stages but the last preserve the
columns of ``docs``. ``sf_dir`` contains the ``documents`` and ``labels`` tables.

Every stage accepts empty input, text of any length and extra columns of any name. The first stage drops null or
blank text, and the third drops rows with a null id and deduplicates by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.quality import QualityModel
from shelfcast.llm.queries import packing_plan, read_table, toxicity_model
from shelfcast.llm.repeats import strip_repeats
from shelfcast.sources.scratch import materialize


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter ``docs`` with a quality model fitted on them. Null and blank text is dropped; ids are ignored."""
    return QualityModel.fit(docs).keep(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using the model trained on the labels in ``sf_dir``. Null and blank text is kept."""
    return toxicity_model(spark, sf_dir).keep(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% similarity on five-word shingles).

    Null and blank text is never grouped and is kept. Rows with a null id are dropped, and ids are deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove twenty-word spans that occurred earlier in the corpus, and recompute ``n_chars``.

    A document is dropped if all its words are removed. Null text becomes empty, and null ids are ordered last.
    """
    stripped_df = strip_repeats(docs, window=20)
    return (
        stripped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else stripped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's chunks to positions in 2048-token sequences. Null or empty text is a single end token."""
    return packing_plan(docs)


STAGES = [
    ("quality", drop_junk),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Entry points that run each corpus operator with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``. Vocabulary files
are read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.arguments import BadArgument
from shelfcast.llm import filters
from shelfcast.llm.alignment import Aligner, with_corpus_support
from shelfcast.llm.byte_pairs import BytePairs
from shelfcast.llm.filter_audit import FilterAudit
from shelfcast.llm.languages import LanguageModel
from shelfcast.llm.licence_templates import BASE_PHRASES, NOTICES
from shelfcast.llm.licences import scan_licences
from shelfcast.llm.main_text import extract_main_text
from shelfcast.llm.near_duplicates import near_duplicates
from shelfcast.llm.neighbours import find_nearest_neighbours
from shelfcast.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_pieces_to_sequences,
)
from shelfcast.llm.quality import QualityModel
from shelfcast.llm.repeats import remove_repeats
from shelfcast.llm.search import SearchIndex
from shelfcast.llm.toxicity import ToxicityModel

SEQUENCE_TOKENS = 2048
NUM_NEIGHBOURS = 10
SEVERITY_GRADES = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_expected_sql(query: Callable[..., DataFrame]) -> str:
    """Load the DuckDB SQL that defines the expected result of ``query``, which must have a same-named ``.sql`` file."""
    return (
        files(__package__).joinpath(f"{query.__name__}.sql").read_text(encoding="utf-8")
    )


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise BadArgument(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a model on the ``toxic`` flags in ``labels``, splitting flagged documents into three severity grades."""
    flags_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return ToxicityModel.fit(
        read_table(spark, data_dir, "documents"),
        flags_df,
        split_flags_into=SEVERITY_GRADES,
    )


def _pieces(docs_df: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    return tokenize_into_pieces(
        docs_df, tokenizer_path, SEQUENCE_TOKENS, end_id=0, word_by_word=True
    )


def packing_plan(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece of ``docs_df`` a position in a 2048-token sequence, replacing its token ids with a checksum."""
    pieces_df = _pieces(docs_df, tokenizer_dir)
    return assign_pieces_to_sequences(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share 85% of their three-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.85
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours found by tree search for every hundredth embedding, excluding itself."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), NUM_NEIGHBOURS
    )


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten BM25 matches for the full text of every hundredth document, excluding itself."""
    docs_df = read_table(spark, data_dir, "documents")
    queries_df = docs_df.filter("doc_id % 100 = 0").selectExpr(
        "doc_id AS query_id", "text"
    )
    return (
        SearchIndex.build(docs_df)
        .search(queries_df, NUM_NEIGHBOURS + 1)
        .filter("doc_id <> query_id")
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("query_id").orderBy("rank"))
        )
        .filter(F.col("rank") <= NUM_NEIGHBOURS)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing the corpus into as few sequences as possible."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed sequences with their token ids and document start offsets."""
    pieces_df = _pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return assemble_sequences(assign_pieces_to_sequences(pieces_df, SEQUENCE_TOKENS))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a hash of the remaining words."""
    normalized_text = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(read_table(spark, data_dir, "documents"), window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and best match score, with the count and span of its base phrases."""
    return (
        scan_licences(read_table(spark, data_dir, "documents"), BASE_PHRASES + NOTICES)
        .withColumn(
            "base",
            F.filter("matches", lambda match: match.template < len(BASE_PHRASES)),
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "CAST(size(base) AS BIGINT) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
            "coalesce(array_max(matches.score), 0D) AS score",
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "CAST(length(text) AS BIGINT) AS n_chars",
        "n_blocks",
        "n_boilerplate",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and of the decoded text."""
    vocabulary = BytePairs.read(vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return vocabulary.encode(
        read_table(spark, data_dir, "documents"), round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high-quality text, from a model trained without labels."""
    docs_df = read_table(spark, data_dir, "documents")
    return QualityModel.fit(docs_df).score(docs_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity from 0 to 3, and whether it is toxic."""
    return toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent its links are corpus-wide."""
    vocab_paths = (
        vocabulary_file(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    aligned_df = Aligner.read(*vocab_paths, word_by_word=True).align(
        read_table(spark, data_dir, "documents")
    )
    hashed_df = aligned_df.withColumn(
        "groups_sha256", F.expr("if(n_groups > 0, sha2(groups, 256), '')")
    ).drop("groups")
    return with_corpus_support(hashed_df).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
        "n_group_links",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five heuristic filters keep, remove and cost per language, at each step of all 120 orderings."""
    filter_chain = {
        "A": filters.min_words_filter(words=100),
        "B": filters.repetition_filter(distinct_percent=80),
        "C": filters.uppercase_ratio_filter(capital_percent=10),
        "D": filters.forbidden_chars_filter("#$%&*|"),
        "E": filters.exact_duplicate_filter(),
    }
    labels_df = read_table(spark, data_dir, "labels")
    audit = FilterAudit.of(
        read_table(spark, data_dir, "documents"), filter_chain, part="lang"
    )
    return audit.report(
        {
            "good_lost": labels_df.filter("quality = 1"),
            "toxic_lost": labels_df.filter("toxic = 1"),
        }
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    vocabulary = BytePairs.read(
        vocabulary_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    predictions_df = LanguageModel.fit(
        docs_df.filter(~is_held_out), vocabulary
    ).predict(docs_df)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )

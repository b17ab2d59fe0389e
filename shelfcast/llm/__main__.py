"""``python -m shelfcast.llm QUERY --source DIR --target DIR`` runs a built-in query and writes the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfcast.llm import queries
from shelfcast.session import start_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.document_languages,
        queries.filter_interactions,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.licence_labels,
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.related_documents,
        queries.nearest_vectors,
        queries.byte_pair_round_trip,
        queries.token_alignment,
        queries.packed_sequences,
        queries.training_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shelfcast.llm",
        epilog="\n".join(
            f"{name:24}{query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="one of those below"
    )
    parser.add_argument(
        "--source", required=True, help="folder of the input tables; never changed"
    )
    parser.add_argument("--target", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session()
    QUERIES[args.query](spark, args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()

"""Run a predefined corpus query on a data directory: ``python -m txrisk.llm QUERY DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from txrisk.llm import queries
from txrisk.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.license_findings,
    queries.similar_documents,
    queries.similar_embeddings,
    queries.document_sketches,
    queries.without_repeated_chunks,
    queries.without_repeated_passages,
    queries.formatted_conversations,
    queries.token_digests,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the result of one query as Parquet."""
    parser = argparse.ArgumentParser(
        prog="txrisk.llm", description="Prepare a corpus for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        summary = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = build_session(f"txrisk {options.query.__name__}")
    options.query(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()

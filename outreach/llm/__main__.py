"""Command-line interface: `python -m outreach.llm <query> --data DATA --output OUT`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from outreach.llm import queries
from outreach.session import build_session
from outreach.sinks.tables import write_table

QUERIES = (
    queries.page_texts,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.deduplicated_lines,
    queries.jaccard_components,
    queries.embedding_duplicates,
    queries.secret_spans,
    queries.token_round_trip,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as the table <output>/<query>."""
    parser = argparse.ArgumentParser(
        prog="outreach.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        sub = subparsers.add_parser(
            query.__name__, help=summary, description=query.__doc__
        )
        sub.add_argument(
            "--data", required=True, help="folder of <table>.parquet inputs"
        )
        sub.add_argument("--output", required=True, help="folder to write to")
        sub.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(build_session(), args.data)
    write_table(result_df, args.output, args.query.__name__).show(truncate=60)


if __name__ == "__main__":
    main()

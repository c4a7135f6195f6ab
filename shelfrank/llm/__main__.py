"""``python -m shelfrank.llm QUERY TABLES OUT`` runs one operator on a directory of tables and writes the result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from shelfrank.llm import queries
from shelfrank.session import build_session

_QUERIES = (
    queries.url_verdicts,
    queries.repetition_verdicts,
    queries.quality_sample,
    queries.language_predictions,
    queries.secret_spans,
    queries.simhash_components,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.chat_texts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(
        prog="shelfrank.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.partition("\n")[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "tables", help="folder with documents.parquet and the other input tables"
        )
        subparser.add_argument("out", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    args.query(
        build_session(f"shelfrank {args.query.__name__}"), args.tables
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()

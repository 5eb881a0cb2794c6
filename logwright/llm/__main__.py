"""Run one operator on a directory of corpus tables: `python -m logwright.llm QUERY DATA_DIR`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from logwright.llm import queries
from logwright.queries.catalog import discover_queries
from logwright.session import build_session
from logwright.sources.scratch import temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and print or save its result."""
    available_queries = discover_queries(queries)
    parser = ArgumentParser(
        prog="logwright.llm", description="Training-data operators on Spark."
    )
    parser.add_argument("query", choices=sorted(available_queries))
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of printing it",
    )
    args = parser.parse_args(argv)
    spark = build_session(f"logwright {args.query}")
    with temporary_scratch(spark):
        result = available_queries[args.query](spark, args.data_dir)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(truncate=100)


if __name__ == "__main__":
    main()

"""``python -m tagatlas.llm QUERY DATA_DIR OUTPUT`` runs one corpus query and writes the result as Parquet."""

import argparse
from collections.abc import Sequence

from tagatlas.llm.queries import QUERIES
from tagatlas.session import build_session
from tagatlas.storage.files import require_absent


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tagatlas.llm", description="Prepare training data for language models."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="folder that holds the tables")
        subparser.add_argument("output", help="folder to create")
    args = parser.parse_args(argv)
    spark = build_session(f"tagatlas {args.name}")
    require_absent(spark, args.output)
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

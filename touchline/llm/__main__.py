"""Run a ready-made corpus query over a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from touchline.llm.queries import QUERIES
from touchline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query in ``argv``, on the active session if there is one."""
    by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="touchline.llm", description=__doc__)
    parser.add_argument("name", choices=by_name)
    parser.add_argument("--data", required=True, help="folder with the tables")
    parser.add_argument("--table", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    by_name[args.name](
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.table)


if __name__ == "__main__":
    main()

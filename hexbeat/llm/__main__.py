"""Run a corpus query on a folder of Parquet tables, and write its result to a new folder."""

import argparse

from hexbeat.llm import queries
from hexbeat.session import build_session

if __name__ == "__main__":
    by_name = {query.__name__: query for query in queries.QUERIES}
    parser = argparse.ArgumentParser(prog="python -m hexbeat.llm", description=__doc__)
    parser.add_argument("query", choices=by_name)
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument(
        "--output", required=True, help="folder to write, which must not exist yet"
    )
    args = parser.parse_args()
    by_name[args.query](build_session(), args.data).write.parquet(args.output)

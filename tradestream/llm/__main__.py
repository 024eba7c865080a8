"""The command line: run one corpus job over a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from tradestream.llm import queries
from tradestream.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tradestream.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--save", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master; by default the one Spark is set up with"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.master), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()

"""The command line: list the plans, run one, or run the whole system."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from tradestream.config import load_system
from tradestream.plans import all_plans
from tradestream.session import build_session
from tradestream.streaming.system import STAGES


def _list_plans(_: argparse.Namespace) -> None:
    for name, plan in all_plans().items():
        print(f"{name:30} {inspect.getdoc(plan).splitlines()[0]}")


def _run_plan(args: argparse.Namespace) -> None:
    plan = all_plans()[args.plan]
    options = {"out_dir": args.out} if args.out else {}
    if options and "out_dir" not in inspect.signature(plan).parameters:
        raise SystemExit(f"{args.plan} keeps no tables; use --save to store its result")
    result_df = plan(build_session(args.master), args.data, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=60)


def _run_system(args: argparse.Namespace) -> None:
    system = replace(
        load_system(build_session(args.master), args.config), stages=args.only
    )
    if args.once:
        system.run_once()
        return
    with system.live():
        system.spark.streams.awaitAnyTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradestream", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one Spark is set up with"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the plans").set_defaults(
        command=_list_plans
    )

    run_parser = subparsers.add_parser("run", help="run one plan over a data folder")
    run_parser.add_argument("plan", choices=all_plans(), metavar="PLAN")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--out", help="folder for the plan's tables and checkpoints"
    )
    run_parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    run_parser.set_defaults(command=_run_plan)

    system_parser = subparsers.add_parser(
        "system", help="run all stages from feeds to notifications"
    )
    system_parser.add_argument(
        "config", help="YAML file that names the feeds, topics and stores"
    )
    system_parser.add_argument(
        "--once", action="store_true", help="stop when the feeds are worked off"
    )
    system_parser.add_argument(
        "--only", nargs="+", choices=STAGES, default=STAGES, help="stages to run"
    )
    system_parser.set_defaults(command=_run_system)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tradestream").setLevel(logging.INFO)
    args.command(args)


if __name__ == "__main__":
    main()

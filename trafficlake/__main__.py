"""Command-line runner: ``python -m trafficlake list`` and
``python -m trafficlake run NAME --tables FOLDER [--out PATH] [--format parquet|json|csv]
[--set KEY=VALUE]``.

``run`` executes one report or job of :mod:`trafficlake.plans` over a folder
of tables and writes its result to ``--out`` (or prints the first rows).
"""

import argparse
import inspect
import sys

from trafficlake.plans import jobs, legacy_reports, message_reports, readings_reports, streams

PLAN_MODULES = (readings_reports, message_reports, legacy_reports, jobs, streams)


def plan_functions() -> dict:
    """Public functions of (spark, root) defined in the plan modules."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m trafficlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding the stored tables")
    run.add_argument("--out", help="where to write the result; prints the first rows when absent")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    run.add_argument("--set", action="append", default=[], metavar="KEY=VALUE", help="session setting; repeatable")
    args = parser.parse_args(argv)

    plans = plan_functions()
    if args.command == "list":
        for name in sorted(plans):
            doc = (inspect.getdoc(plans[name]) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if args.name not in plans:
        print(f"unknown report: {args.name}", file=sys.stderr)
        return 2

    from trafficlake.session import build_session

    spark = build_session(master=args.master, conf=dict(pair.split("=", 1) for pair in args.set))
    result = plans[args.name](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

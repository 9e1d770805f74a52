"""Run one job from the command line.

    python -m salesmart list
    python -m salesmart run top_markets_net_sales --root /data/warehouse \\
        --param fiscal_year=2021 --param n=5 [--output /data/out/top_markets]

Parameters are passed as name=value and read as the type that the job
declares: text, a date (2024-06-30), or else JSON; null where it may be None.  Without --output the first
rows are printed; with it the result is written as parquet to a new folder
(the run fails if the folder exists).
"""

from __future__ import annotations

import argparse
import inspect
import json
from datetime import date

from salesmart.jobs import catalogue, feed, models, sales

MODULES = (sales, catalogue, feed, models)


def jobs() -> dict:
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == mod.__name__:
                out[name] = fn
    return out


def _value(text: str, kind: str):
    """Convert a parameter's text by the job's annotation for it."""
    kinds = [k.strip() for k in kind.split("|")]
    if "None" in kinds and text == "null":
        return None
    if "str" in kinds:
        return text
    if "date" in kinds:
        return date.fromisoformat(text)
    return json.loads(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder with one <table>.parquet per input table")
    run.add_argument("--param", action="append", default=[], help="name=value")
    run.add_argument("--output", help="write the result as parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return

    from pyspark.sql import SparkSession

    params = {}
    for item in args.param:
        key, _, text = item.partition("=")
        params[key] = _value(text, str(inspect.signature(registry[args.job]).parameters[key].annotation))
    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.root, **params)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

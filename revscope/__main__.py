"""Command line: search reviews, or run one report over a data folder.

    python -m revscope search /data/delivery --products 10037554,10100040 --start 2016-01-01
    python -m revscope search /shared/stores/2017-01 --users "x***y" --out /shared/exports/hits
    python -m revscope list
    python -m revscope run lookup_products_in_range /data/reviews --show 20
    python -m revscope run build_review_store /data/reviews --out /shared/exports/index

A search reads a published store, or all text files below a folder. The session comes from ``spark-submit`` or, when run directly, a local one.
``spark.checkpoint.dir`` must name a shared folder; reports that write put
their output there.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime, timezone

from revscope.operators import lookup
from revscope.plans import jobs, line_queries, review_queries, store_queries, wide_queries
from revscope.plans.store import StoreNotPublished, open_store
from revscope.plans.text_search import search_folder
from revscope.session import build_session

MODULES = (review_queries, line_queries, wide_queries, store_queries, jobs)


def report_names() -> list[str]:
    names = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"] and len(params) == 2:
                    names.append(name)
    return sorted(names)


def find_report(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and name in report_names():
            return fn
    raise SystemExit(f"unknown report {name!r}; see `python -m revscope list`")


def _items(text: str) -> list[str]:
    """Keys of a comma-separated argument, kept exactly."""
    return text.split(",")


def _instant(text: str) -> datetime:
    """A date or time, in UTC unless it names a zone."""
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def search(spark, source: str, **wanted):
    """Search a published store, or the text files below a folder."""
    try:
        store = open_store(spark, source)
    except StoreNotPublished:
        return search_folder(spark, source, **wanted)
    return lookup.search(store, **wanted)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("data_dir")
    find = sub.add_parser("search", help="search a store or a folder of text files")
    find.add_argument("source", help="a published store, or a folder of delivered text files")
    find.add_argument("--products", type=_items, help="comma-separated product ids")
    find.add_argument("--users", type=_items, help="comma-separated user names")
    find.add_argument("--start", type=_instant, help="earliest review time, itself included")
    find.add_argument("--end", type=_instant, help="latest review time, itself included")
    for command in (run, find):
        command.add_argument("--out", help="write the result as Parquet to this folder")
        command.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
        command.add_argument("--master", help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(report_names()))
        return 0
    spark = build_session(master=args.master)
    if args.command == "search":
        result = search(spark, args.source, products=args.products, users=args.users, start=args.start, end=args.end)
    else:
        result = find_report(args.report)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run the full refresh or any named query.

    python -m ordermart refresh --source /data/exports [--database ordermart] [--root PATH] [--format csv]
    python -m ordermart query v_revenue_by_state --source /data/exports [--rows 50]
    python -m ordermart view v_monthly_revenue --database ordermart [--states SP RJ] [--year 2020 --half 2]
    python -m ordermart list

``refresh`` reads the nine exports, builds and stores the six warehouse
tables, registers the eight views and prints the stored row counts.
``query`` prints the first rows of one named query; ``view`` computes one of
the eight views over the stored warehouse, optionally on a slice.  The Spark
session comes from ``spark-submit`` or, when run directly, a local session
with the recommended settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ordermart.plans import jobs, queries
from ordermart.session import build_session, warehouse_root
from ordermart.sources.raw import read_raw_tables


def query_functions() -> dict:
    """Named queries: public functions of ``ordermart.plans.queries`` taking (spark, source_dir)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ == queries.__name__ and not name.startswith("_"):
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse ``argv`` (default: the process arguments), run the command, return its exit code."""
    parser = argparse.ArgumentParser(prog="python -m ordermart", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="full refresh of the warehouse")
    refresh.add_argument("--source", required=True, help="folder with the nine raw exports")
    refresh.add_argument("--database", default="ordermart")
    refresh.add_argument("--root", help="warehouse folder (default: under spark.sql.warehouse.dir)")
    refresh.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    refresh.add_argument("--at-scale-layout", action="store_true", help="partition and bucket the stored tables")
    query = sub.add_parser("query", help="show one named query")
    query.add_argument("name")
    query.add_argument("--source", required=True)
    query.add_argument("--rows", type=int, default=20)
    view = sub.add_parser("view", help="one view over the stored warehouse, optionally sliced")
    view.add_argument("name")
    view.add_argument("--database", default="ordermart")
    view.add_argument("--states", nargs="*")
    view.add_argument("--year", type=int)
    view.add_argument("--half", type=int, choices=[1, 2])
    view.add_argument("--rows", type=int, default=20)
    sub.add_parser("list", help="list the named queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(query_functions().items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session()
    if args.command == "refresh":
        raw = read_raw_tables(spark, args.source, fmt=args.format)
        root = args.root or warehouse_root(spark, args.database)
        layouts = jobs.LAYOUT_AT_SCALE if args.at_scale_layout else None
        jobs.etl_full_refresh(spark, raw, root, args.database, layouts).show(truncate=False)
        return 0
    if args.command == "view":
        df = jobs.stored_view(spark, args.database, args.name, args.states, args.year, args.half)
        df.show(args.rows, truncate=False)
        return 0
    fns = query_functions()
    if args.name not in fns:
        print(f"unknown query {args.name!r}; see `python -m ordermart list`", file=sys.stderr)
        return 2
    fns[args.name](spark, args.source).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

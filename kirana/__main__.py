"""Command line: ``python -m kirana {backfill,daily-refresh,undo-daily-load,report} ...``.

A scheduler runs ``backfill`` once and ``daily-refresh`` every day (safe to rerun);
``undo-daily-load`` takes the last refresh back, and ``report`` prints any named query over a raw export folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kirana")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("backfill", "daily-refresh"):
        p = sub.add_parser(name)
        p.add_argument("--raw", required=True, help="folder of the raw export tables")
        p.add_argument("--root", required=True, help="lakehouse root folder")
        p.add_argument("--min-rows", type=int, default=50_000)
    undo = sub.add_parser("undo-daily-load")
    undo.add_argument("--root", required=True, help="lakehouse root folder")
    r = sub.add_parser("report")
    r.add_argument("name", help="named query, e.g. kpi_summary")
    r.add_argument("--raw", required=True)
    r.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"kirana-{args.command}").getOrCreate()
    if args.command == "report":
        from kirana.plans import queries
        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown query {args.name}")
        fn(spark, args.raw).show(args.rows, truncate=False)
        return 0
    from kirana.plans.jobs import Lakehouse
    if args.command == "undo-daily-load":
        print(Lakehouse(spark, "", args.root).undo_daily_load().count(), "sales left")
        return 0
    lake = Lakehouse(spark, args.raw, args.root, min_rows=args.min_rows)
    counts = lake.backfill() if args.command == "backfill" else lake.daily_refresh()
    counts.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

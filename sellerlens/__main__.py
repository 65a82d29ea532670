"""Command line: run the scheduled jobs against a landing folder and a store.

    python -m sellerlens refresh   --data /landing --store /warehouse/seller [--as-of 2024-09-11]
    python -m sellerlens stream    --data /landing --store /warehouse/seller --checkpoints /warehouse/ckpt
    python -m sellerlens freshness --data /landing [--now 2024-09-11T00:00:00]

``refresh`` loads every feed into its stored table and republishes the mart;
``stream`` takes in the files landed since the last run (one folder per feed,
``<data>/<feed>/``) and republishes the mart; ``freshness`` prints the row count
and latest date of every stored table.
"""

from __future__ import annotations

import argparse
import datetime as dt

from sellerlens.plans import refresh
from sellerlens.plans.tables import Tables
from sellerlens.session import build_session
from sellerlens.sources.schemas import FEED_NAMES
from sellerlens.sources.store import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sellerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "stream", "freshness"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True, help="landing folder")
        p.add_argument("--store", help="folder of the stored tables")
        p.add_argument("--checkpoints", help="folder of the stream checkpoints")
        p.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="day of the run (default: today)")
        p.add_argument("--now", type=dt.datetime.fromisoformat, default=dt.datetime.now(), help="time to judge freshness by (default: now)")
        p.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "refresh":
        store = TableStore(spark, args.store)
        refresh.full_refresh(spark, args.data, store, args.as_of).show(truncate=False)
    elif args.command == "stream":
        from sellerlens.streaming.merge import incremental_refresh

        store = TableStore(spark, args.store)
        sources = {feed: (f"{args.data.rstrip('/')}/{feed}", None) for feed in FEED_NAMES}
        mart = incremental_refresh(spark, sources, store, args.checkpoints, args.as_of)
        print(f"published mart: {mart.count()} product-days")
    else:
        store = TableStore(spark, args.store) if args.store else None
        tables = Tables(spark, None if store else args.data, store)
        refresh.table_freshness(tables, args.now).show(truncate=False)


if __name__ == "__main__":
    main()

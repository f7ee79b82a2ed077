"""Command line: load archives, refresh the marts, or run a job over input tables.

    python -m deedflow ingest  --archives s3a://landing/feed/ --lake s3a://lake/sales
    python -m deedflow refresh --lake s3a://lake/sales --as-of 2026-06-29
    python -m deedflow query   price_trends --tables /data/tables --as-of 2026-06-29 --show 20
    python -m deedflow query   stats_agg --tables /data/tables --output /data/out/stats_agg

The lake folder holds the raw table, the load quarantine and archive
summaries (``raw/``, ``quarantine/``, ``archive_summary/``) and the marts
(``marts/``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from deedflow.plans import ingest, jobs, refresh
from deedflow.session import build_session
from deedflow.sources import archives
from deedflow.sources.store import TableStore


def _jobs() -> dict:
    return {name[: -len("_job")]: fn for name, fn in vars(jobs).items() if name.endswith("_job") and callable(fn)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="deedflow", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    commands = parser.add_subparsers(dest="command", required=True)

    load = commands.add_parser("ingest", help="load archives into the raw table")
    load.add_argument("--archives", required=True, help="folder of archive files (read recursively)")
    load.add_argument("--lake", required=True, help="lake folder holding the raw table")

    rebuild = commands.add_parser("refresh", help="rebuild the sales snapshot and marts from the raw table")
    rebuild.add_argument("--lake", required=True)
    rebuild.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    rebuild.add_argument("--on-error", choices=["quarantine", "fail"], default="quarantine")

    run = commands.add_parser("query", help="run one job over a folder of input tables")
    run.add_argument("name", choices=sorted(_jobs()))
    run.add_argument("--tables", required=True, help="folder with raw_lines.parquet and the other inputs")
    run.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--output", default=None, help="write the result as Parquet here instead of printing")

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "ingest":
        raw, quarantine, summary = ingest.load_tables(spark, args.lake)
        result = ingest.ingest_archives(archives.list_archives(spark, args.archives), raw, quarantine, summary)
        print(f"load {result.load_id}: {result.lines.count()} lines at {result.load_time}")
    elif args.command == "refresh":
        raw, _, _ = ingest.load_tables(spark, args.lake)
        stored = raw.read()
        as_of = jobs.resolve_as_of(stored, args.as_of)
        store = TableStore(spark, f"{args.lake.rstrip('/')}/marts")
        refresh.refresh_marts(spark, stored, store, as_of, on_error=args.on_error).show()
    else:
        job = _jobs()[args.name]
        kwargs = {"as_of": args.as_of} if "as_of" in inspect.signature(job).parameters and args.as_of else {}
        result = job(spark, args.tables, **kwargs)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

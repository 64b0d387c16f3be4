"""Command line: run the consortium sync or one report over a folder of tables.

    python -m shelfsync sync --tables DIR --out DIR [--run-date YYYY-MM-DD]
                             [--since YYYY-MM-DD] [--tenant ID] [--settings FILE.json]
                             [--add-query FILE.sql] [--delete-query FILE.sql] [--no-deliver]
    python -m shelfsync verify MANIFEST.json --out DIR
    python -m shelfsync report NAME --tables DIR --out DIR
"""

from __future__ import annotations

import argparse
from pathlib import Path

from shelfsync import jobs
from shelfsync.model import default_since, to_date
from shelfsync.plans import sync
from shelfsync.plans.verification import verify_files
from shelfsync.session import build_session
from shelfsync.sources.catalog import load_catalog
from shelfsync.sources.settings import read_settings_json


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfsync")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("sync", help="write the ADD and DELETE files and the manifest")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--run-date", default=None)
    run.add_argument("--since", default=None)
    run.add_argument("--tenant", type=int, default=None)
    run.add_argument("--settings", default=None,
                     help="JSON member list to use in place of the member_settings table")
    run.add_argument("--add-query", default=None, help="Spark SQL text that replaces the ADD feed")
    run.add_argument("--delete-query", default=None,
                     help="Spark SQL text that replaces the DELETE feed")
    run.add_argument("--no-deliver", action="store_true",
                     help="mark every file 'disabled' in the manifest")
    verify = sub.add_parser("verify", help="compare written feed files with their manifest")
    verify.add_argument("manifest")
    verify.add_argument("--out", required=True, help="the folder of the feed files")
    report = sub.add_parser("report", help="write one report as parquet")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "sync":
        import datetime as dt
        run_date = to_date(args.run_date) if args.run_date else dt.date.today()
        since = args.since or default_since(run_date)
        catalog = load_catalog(spark, args.tables, with_settings=not args.settings)
        if args.settings:
            catalog.member_settings = read_settings_json(spark, args.settings)
        texts = {"ADD": args.add_query, "DELETE": args.delete_query}
        queries = {operation: Path(path).read_text(encoding="utf-8")
                   for operation, path in texts.items() if path}
        result = sync.consortium_sync(spark, catalog, since, run_date, args.out,
                                      tenant_id=args.tenant, deliver=not args.no_deliver,
                                      queries=queries)
        result.manifest.show(truncate=False)
    elif args.command == "verify":
        verify_files(spark, args.out, args.manifest).orderBy("file_name").show(1000, truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()

"""Command line: run the daily load, a restart, or print the reports.

    python -m shoplake daily-load --landing s3://bucket/landing \
        --database warehouse --location s3://bucket/warehouse.db --date 2024-07-05
    python -m shoplake load-files --sales s3://bucket/in/sales.json --framing json_array \
        --catalog s3://bucket/in/catalog.csv --database ... --date 2024-07-05
    python -m shoplake load-arrivals --files s3://bucket/in --manifest s3://bucket/files.parquet \
        --database ... --date 2024-07-05
    python -m shoplake restart --landing ... --database ... --from-date 2024-03-01
    python -m shoplake reports --database ... --location ... --out s3://bucket/reports

On a cluster: ``spark-submit --py-files shoplake.zip shoplake/__main__.py daily-load ...``.

``--landing`` is a folder of landing tables (``txn_landing``,
``catalog_landing`` as Parquet). Without ``--date`` every landed date is
loaded (a backfill). Reports are written as Parquet folders, one per report.
"""

from __future__ import annotations

import argparse
import datetime as dt

from shoplake.plans import daily
from shoplake.plans.arrivals import load_arrived_files
from shoplake.session import build_session
from shoplake.sources.files import FRAMINGS
from shoplake.sources.landing import read_landing_table
from shoplake.sources.warehouse import Warehouse


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoplake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def warehouse_args(p):
        p.add_argument("--database", required=True, help="catalog database of the tables")
        p.add_argument("--location", help="folder of the database (shared storage)")

    load = sub.add_parser("daily-load", help="ingest and curate load dates")
    load.add_argument("--landing", required=True)
    warehouse_args(load)
    load.add_argument("--date", type=_date, action="append", help="load date (repeatable)")
    load.add_argument("--mode", choices=("append", "replace"), default="append")
    load.add_argument("--dates-per-run", type=int, default=None)

    files = sub.add_parser("load-files", help="load one date from its JSON and CSV files")
    files.add_argument("--sales", required=True, help="JSON file or folder")
    files.add_argument("--framing", choices=FRAMINGS, required=True)
    files.add_argument("--catalog", required=True, help="CSV file or folder, with headers")
    warehouse_args(files)
    files.add_argument("--date", type=_date, required=True, help="load date stamped on every row")
    files.add_argument("--mode", choices=("append", "replace"), default="append")

    arrived = sub.add_parser("load-arrivals", help="load the files that arrived on a day into the raw tables")
    arrived.add_argument("--files", required=True, help="landing folder")
    arrived.add_argument("--manifest", required=True, help="Parquet with file_name, framing and arrived_at")
    warehouse_args(arrived)
    arrived.add_argument("--date", type=_date, required=True, action="append", help="day of arrival, stamped on every row (repeatable)")

    restart = sub.add_parser("restart", help="rerun from a stopped date in replace mode")
    restart.add_argument("--landing", required=True)
    warehouse_args(restart)
    restart.add_argument("--from-date", type=_date, required=True)

    rep = sub.add_parser("reports", help="write the three reports as Parquet")
    warehouse_args(rep)
    rep.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session()
    wh = Warehouse(spark, args.database, args.location)
    if args.command == "load-arrivals":
        result = load_arrived_files(wh, args.files, spark.read.parquet(args.manifest), args.date)
        print(f"loaded {len(result.loaded)} file(s); rejected: {result.rejected}")
    elif args.command != "reports":
        if args.command == "load-files":
            results = [daily.load_files(wh, args.date, args.sales, args.framing, args.catalog, args.mode)]
        else:
            txn = read_landing_table(spark, args.landing, "txn_landing")
            cat = read_landing_table(spark, args.landing, "catalog_landing")
            if args.command == "daily-load":
                results = daily.run_daily_load(wh, txn, cat, args.date, args.mode, args.dates_per_run)
            else:
                results = daily.restart_daily_load(wh, txn, cat, args.from_date)
        for r in results:
            print(f"loaded {len(r.load_dates)} date(s); rejected sales batches: "
                  f"{[d.isoformat() for d in r.rejected_sales]}; rejected catalog batches: "
                  f"{[d.isoformat() for d in r.rejected_catalog]}")
    else:
        for name, df in daily.reports(wh).items():
            df.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/{name}")
            print(f"wrote {name}")

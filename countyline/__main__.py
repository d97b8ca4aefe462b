"""Command line: run the warehouse jobs with spark-submit or ``python -m countyline``.

    python -m countyline ingest  --landed DIR --lake DIR --quarantine DIR
    python -m countyline refresh --landed DIR --lake DIR --quarantine DIR --warehouse DIR --exports DIR
    python -m countyline update  --landed DIR --lake DIR --quarantine DIR --warehouse DIR
    python -m countyline report  --warehouse DIR --out DIR
    python -m countyline report  --lake DIR [--start DAY] [--end DAY] --out DIR

``refresh`` builds every warehouse table anew; ``update`` adds what is new to a warehouse of its own,
whose keys never move.  A report from the lake needs no warehouse.

``--landed`` is a folder of landed Parquet tables (``case_feed.parquet`` ...), or with
``--csv`` a folder of landed CSV files.  The session must name a shared
``spark.checkpoint.dir``; the recommended settings are applied where the session has none.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from countyline.plans.daily_warehouse import refresh_changed_days
from countyline.plans.ingest import load_feed
from countyline.plans.model import lake_state_report
from countyline.plans.warehouse import refresh_warehouse
from countyline.session import RECOMMENDED_CONF
from countyline.sources.feed_csv import read_feed_csv
from countyline.sources.tables import case_feed
from countyline.sources.warehouse import Warehouse


def _landed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv:
        return read_feed_csv(spark, args.landed, landing_columns=True)
    return case_feed(spark, args.landed)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="countyline")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "refresh", "update"):
        p = sub.add_parser(name)
        p.add_argument("--landed", required=True)
        p.add_argument("--csv", action="store_true", help="landed files are headered CSV")
        p.add_argument("--lake", required=True)
        p.add_argument("--quarantine", required=True)
        if name != "ingest":
            p.add_argument("--warehouse", required=True)
        if name == "refresh":
            p.add_argument("--exports", required=True)
    rep = sub.add_parser("report")
    source = rep.add_mutually_exclusive_group(required=True)
    source.add_argument("--warehouse")
    source.add_argument("--lake")
    rep.add_argument("--start", help="first day to report from the lake")
    rep.add_argument("--end", help="last day to report from the lake")
    rep.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"countyline-{args.command}")
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)

    if args.command == "ingest":
        load_feed(spark, _landed(spark, args), args.lake, args.quarantine)
    elif args.command == "refresh":
        refresh_warehouse(spark, _landed(spark, args), args.lake, args.quarantine, args.warehouse, args.exports)
    elif args.command == "update":
        load_feed(spark, _landed(spark, args), args.lake, args.quarantine)
        refresh_changed_days(spark, args.lake, args.warehouse)
    else:
        if args.lake:
            report = lake_state_report(spark, args.lake, args.start, args.end)
        else:
            report = Warehouse(spark, args.warehouse).read("report.state_daily_new")
        report.write.mode("overwrite").option("header", "true").csv(args.out)


if __name__ == "__main__":
    main()

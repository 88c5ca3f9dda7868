"""Command-line entry points for the jobs that write outputs.

    spark-submit --py-files hydrogrid.zip hydrogrid/cli.py water-balance --tables /data/tables --out /data/wb
    python -m hydrogrid ingest-precipitation --tables /data/tables --out /data/precip

Each subcommand reads the tables folder, runs one job and writes its
outputs; stateful subcommands keep their state under ``--state``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from hydrogrid.plans import catalog_jobs, export, ingest, land_jobs, map_tiles, precip_jobs, streaming_jobs, water_balance
from hydrogrid.sources import sinks
from hydrogrid.sources.catalog_feed import load_responses


def _date(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hydrogrid", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    def add(name, help_text, out=True):
        sp = sub.add_parser(name, help=help_text)
        sp.add_argument("--tables", required=True, help="folder holding the <table>.parquet inputs")
        if out:
            sp.add_argument("--out", required=True, help="output folder")
        return sp

    add("water-balance", "processed water-balance table, partitioned by year and month")
    sp = add("refresh-water-balance", "incremental refresh of the water-balance table", out=False)
    sp.add_argument("--state", required=True, help="folder for state, progress and the output table")
    sp = add("ingest-land", "land granules of a date range to the long land table")
    sp.add_argument("--start", type=_date, default=dt.date(2023, 1, 1))
    sp.add_argument("--end", type=_date, default=dt.date(2023, 1, 31))
    sp = add("ingest-precipitation", "one precipitation granule per requested month")
    sp.add_argument("--allow-missing", action="store_true", help="write even if some months have no granule")
    add("extract-precipitation", "staged precipitation granules to the extracted table")
    add("export-land", "slim land export as Parquet and CSV")
    add("export-precipitation", "slim extracted-precipitation export as Parquet and CSV")
    add("validate-requests", "accepted and quarantined fetch requests")
    add("check-land", "validated land rows and quarantined values")
    add("check-extract", "validated extracted rows and quarantined values")
    add("latest-land", "current land table, one latest delivery per cell-month")
    add("update-latest-land", "merge new deliveries into the current land table")
    add("balance-tiles", "monthly sums of the water balance on map tiles of every size")
    sp = add("granule-mosaic", "staged granules of one or more folders as one grid dataset")
    sp.add_argument("--more-tables", nargs="*", default=[], help="further folders with staged granules")
    sp = sub.add_parser("load-responses", help="entries of catalog search responses, one row each")
    sp.add_argument("--responses", required=True, help="Parquet table of responses (short_name, month, page, response)")
    sp.add_argument("--out", required=True, help="output folder")
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    t, out = getattr(args, "tables", None), getattr(args, "out", None)
    if args.job == "water-balance":
        water_balance.write_water_balance(water_balance.water_balance_table(spark, t), out)
    elif args.job == "refresh-water-balance":
        streaming_jobs.refresh_water_balance(
            spark, f"{t}/land_surface.parquet", f"{t}/precip_monthly.parquet", args.state
        )
    elif args.job == "ingest-land":
        report = ingest.run_ingest_land(spark, t, out, args.start, args.end)
        sinks.write_parquet(report.unusable, f"{out}/_report")
    elif args.job == "ingest-precipitation":
        ingest.run_ingest_precipitation(spark, t, out, fail_on_missing=not args.allow_missing)
    elif args.job == "extract-precipitation":
        ingest.run_extract_precipitation(spark, t, out)
    elif args.job == "export-land":
        export.write_slim(export.slim_export_land(spark, t), f"{out}/parquet", f"{out}/csv")
    elif args.job == "export-precipitation":
        export.write_slim(export.slim_export_precip(spark, t), f"{out}/parquet", f"{out}/csv")
    elif args.job == "validate-requests":
        catalog_jobs.write_request_validation(
            catalog_jobs.request_validation(spark, t), f"{out}/valid", f"{out}/quarantine"
        )
    elif args.job == "check-land":
        valid, bad = land_jobs.split_valid_land(spark, t)
        sinks.write_parquet(valid, f"{out}/validated")
        sinks.write_parquet(bad, f"{out}/quarantine")
    elif args.job == "check-extract":
        valid, bad = precip_jobs.split_valid_extract(spark, t)
        sinks.write_parquet(valid, f"{out}/validated")
        sinks.write_parquet(bad, f"{out}/quarantine")
    elif args.job == "latest-land":
        sinks.write_partitioned(land_jobs.land_latest_version(spark, t), out, replace_all=True)
    elif args.job == "update-latest-land":
        land_jobs.update_latest_land(spark, t, out)
    elif args.job == "balance-tiles":
        map_tiles.write_balance_tiles(water_balance.analysis_input(spark, t, availability=True), out)
    elif args.job == "granule-mosaic":
        ingest.run_granule_mosaic(spark, [t, *args.more_tables], f"{out}/mosaic", f"{out}/rejected")
    elif args.job == "load-responses":
        load_responses(spark.read.parquet(args.responses), f"{out}/entries", f"{out}/failed")


# Session settings for jobs started from the command line. Adaptive
# execution starts from many shuffle partitions and coalesces them to about
# 256 MB each, splits skewed join partitions, and scans read 256 MB splits;
# settings given on the command line (--conf) take precedence.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def session(app: str) -> SparkSession:
    """The job's session: command-line settings first, then the defaults."""
    spark = SparkSession.builder.appName(app).getOrCreate()
    given = spark.sparkContext.getConf()
    for key, value in SESSION_DEFAULTS.items():
        if not given.contains(key):
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    run(args, session(f"hydrogrid-{args.job}"))
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: ``python -m urbanlake <command> --tables ROOT --out FOLDER``.

Commands: ``refresh`` (silver, contract gate, staging and mart, model tests), ``quality``
(contract report; exit status 1 when it fails), ``backfill`` (run all backfill requests) and
``sample`` (stratified sample export with manifest).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="urbanlake")
    parser.add_argument("command", choices=["refresh", "quality", "backfill", "sample"])
    parser.add_argument("--tables", required=True, help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", required=True, help="folder for the written tables")
    args = parser.parse_args(argv)

    from urbanlake.plans import backfill, queries, refresh, sample
    from urbanlake.sources.tables import Tables

    spark = SparkSession.builder.appName(f"urbanlake-{args.command}").getOrCreate()
    bronze = queries.bronze(spark, args.tables)
    if args.command == "refresh":
        checks = refresh.gated_refresh(spark, bronze, refresh.RefreshPaths(args.out))
        checks.show(truncate=False)
        return 0 if all(r["passed"] for r in checks.collect()) else 1
    if args.command == "quality":
        paths = refresh.RefreshPaths(args.out)
        silver, _ = refresh.compact_silver(spark, bronze, paths.silver)
        try:
            refresh.quality_check(silver, paths.report, raise_on_failure=True)
        except refresh.ContractFailed as exc:
            print(exc, file=sys.stderr)
            return 1
        return 0
    t = Tables(spark, args.tables)
    if args.command == "backfill":
        backfill.run_backfill(
            spark, t.backfill_requests, t.sources, t.datastreams, t.finished_windows, bronze, backfill.BackfillPaths(args.out)
        ).show(truncate=False)
        return 0
    records = queries.LH.dedup_observations(bronze)
    sample.run_sample(spark, records, t.datastreams, t.sources, sample.SamplePaths(args.out))
    return 0


if __name__ == "__main__":
    sys.exit(main())

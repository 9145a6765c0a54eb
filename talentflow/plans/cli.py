"""Command line for the writing jobs, for spark-submit or a scheduler.

    spark-submit -m talentflow.plans.cli ingest --data DIR --warehouse DIR
    python -m talentflow.plans.cli audit --data DIR --warehouse DIR [--strict] [--as-of TIME]

``--data`` holds the input tables (``landed_pages.parquet`` and, when present,
the staging and ledger tables loaded before); ``--warehouse`` is the writable
folder. ``audit`` and ``daily`` exit with status 1 when the quality gate trips.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import functions as F

from talentflow.operators.marts import Marts
from talentflow.plans.ingest import ingest_pages, replay_pages
from talentflow.plans.jobs import audit, daily_run, exit_code, write_marts
from talentflow.session import build_session
from talentflow.sources.layout import layout_over
from talentflow.sources.warehouse import read_table, table_path


#: Limits of the quality checks that an audit can be given.
LIMITS = (("max_hours", float, "hours that the newest rows may be old"), ("max_rate", float, "share of records in quarantine"),
          ("min_volume", int, "records that a first run should load"), ("max_zero_rate", float, "share of postings without a skill"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="talentflow")
    parser.add_argument("command", choices=("ingest", "replay", "build-marts", "audit", "daily"))
    parser.add_argument("--data", required=True)
    parser.add_argument("--warehouse", required=True)
    parser.add_argument("--run-id")
    parser.add_argument("--strict", action="store_true")
    parser.add_argument("--as-of", help="audit time, ISO-8601 (default: now)")
    for name, kind, what in LIMITS:
        parser.add_argument("--" + name.replace("_", "-"), type=kind, help=f"audit: {what}")
    parser.add_argument("--pull-date", type=dt.date.fromisoformat, help="daily: the day to load (default: the newest)")
    parser.add_argument("--terms", nargs="+", help="daily: the search terms to load")
    args = parser.parse_args(argv)

    spark = build_session("talentflow-" + args.command)
    layout = layout_over(spark, args.data, args.warehouse)
    if args.command in ("ingest", "replay"):
        load = ingest_pages if args.command == "ingest" else replay_pages
        result = load(spark, layout, read_table(spark, args.data, "landed_pages"))
        print(result.run_id, result.counters)
        return 0
    if args.command == "build-marts":
        write_marts(layout.marts, layout.staging(spark)).show(truncate=False)
        return 0
    if args.command == "audit":
        staging = layout.staging(spark)
        limits = {name: getattr(args, name) for name, *_ in LIMITS if getattr(args, name) is not None}
        as_of = F.lit(dt.datetime.fromisoformat(args.as_of)).cast("timestamp") if args.as_of else None
        checked = audit(spark, layout, staging, layout.runs(spark), Marts.from_staging(staging), as_of=as_of,
                        run_id=args.run_id, strict=args.strict,
                        base_log=table_path(args.data, "data_quality_checks"), **limits)
        checked.select("ordinal", "check_name", "status", "observed_value", "threshold_value").show(truncate=False)
        return exit_code(checked)
    steps = daily_run(spark, layout, read_table(spark, args.data, "landed_pages"), pull_date=args.pull_date,
                      terms=tuple(args.terms) if args.terms else None, strict=args.strict,
                      base_log=table_path(args.data, "data_quality_checks"))
    steps.show(truncate=False)
    return 1 if steps.filter(F.col("outcome") != "SUCCESS").count() else 0


if __name__ == "__main__":
    sys.exit(main())

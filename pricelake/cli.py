"""Command line: list the jobs, or run one over a data set folder.

    python -m pricelake list
    python -m pricelake run daily_summary /data/market
    python -m pricelake run metrics_model /data/market --out /data/out/metrics --format parquet
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricelake.plans import analytics, checks, columns, daily, history, ingest, models, report, tables, ticks, universe
from pricelake.session import build_session
from pricelake.sources import quotes
from pricelake.streaming import alerts, live
from pricelake.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, Job]:
    """Every job that takes (spark, data_dir), by name."""
    modules = [alerts, analytics, checks, columns, daily, history, ingest, live, models, report, tables, ticks, universe]
    found: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "__dict__", {}):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code and code.co_varnames[:2] == ("spark", "data_dir") and returns in ("DataFrame", DataFrame):
                    found[name] = fn
    found["normalize_index_quotes"] = quotes.normalize_index_quotes
    found["normalize_commodity_quotes"] = quotes.normalize_commodity_quotes
    for name in ("tick_stream_ingest", "quiet_periods", "refresh_on_quiet", "raw_row_stream_load", "tick_stream_from_time"):
        found[f"stream_{name}"] = getattr(streams, name)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricelake", description="Run pricelake jobs over a data set folder.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None, help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'pricelake list'")
    spark = build_session(app_name=f"pricelake-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        getattr(writer, args.format)(args.out)
    else:
        print("\t".join(result.columns))
        for row in result.toLocalIterator():
            print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())

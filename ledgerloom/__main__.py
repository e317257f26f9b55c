"""Run a named job over a folder of business tables and write its result.

    python -m ledgerloom list
    python -m ledgerloom trial_balance /data/erp /out/trial_balance --format csv

The session comes from ``spark-submit`` when run there, or is a local one otherwise.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import assets, budget, closing, collections, contacts, ingest, ledger, payroll, quality, reports, statements, treasury, workforce
from .streaming import ledger as ledger_stream
from .streaming import mail as mail_stream

MODULES = (ledger, statements, closing, collections, assets, budget, payroll, workforce, contacts, quality, treasury, reports, ingest, ledger_stream, mail_stream)


def jobs() -> dict:
    """Every job taking (spark, base_dir), by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out", nargs="?", help="output path")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            print(f"{name}: {(inspect.getdoc(available[name]) or '').splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables or not args.out:
        parser.error("give a known job, a tables folder and an output path (see 'list')")
    spark = SparkSession.getActiveSession()
    if spark is None:
        from .session import local_session

        spark = local_session()
    result = available[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    elif args.format == "json":
        writer.json(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

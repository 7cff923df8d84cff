"""Command line: run one warehouse job over a folder of raw extract tables.

    spark-submit --py-files strata.zip strata/__main__.py refresh_warehouse /data/extracts
    python -m strata load_silver /data/extracts --as-of 2025-01-01
    python -m strata sales_by_customer /data/extracts --output /data/reports/sales_by_customer

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are those of the submitting command.  Results are shown (first
rows) or, with ``--output``, written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strata.plans import baskets, checks, customers, deliveries, gold, history, loads, profiles, reports, silver

MODULES = [silver, gold, reports, baskets, customers, deliveries, checks, profiles, history, loads]


def jobs() -> dict:
    """Every job taking (spark, root[, as_of]) by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if returns_frame and params[:2] == ["spark", "root"] and all(p == "as_of" for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="strata", description="Run a warehouse job over a folder of raw extracts.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("root", help="folder holding the raw extract tables")
    parser.add_argument("--as-of", type=date.fromisoformat, default=None, help="load date (yyyy-MM-dd), today if not given")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    fn = registry[args.job]
    dated = "as_of" in inspect.signature(fn).parameters
    if args.as_of and not dated:
        parser.error(f"{args.job} takes no load date")

    spark = SparkSession.builder.appName(f"strata {args.job}").getOrCreate()
    result = fn(spark, args.root, as_of=args.as_of or date.today()) if dated else fn(spark, args.root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

"""Run one named job from the command line.

    python -m svcmaturity JOB TABLES_DIR [--output PATH] [--format parquet|csv] [--show N]

TABLES_DIR holds the ``deliveries``, ``prac_raw`` and ``ci_raw`` tables.  The
result is written to PATH (a new folder) when given, otherwise its first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import queries
from .session import build_session


def job_names() -> list[str]:
    hidden = {"publication", "feed_kpis", "export_silver"}
    return sorted(
        n
        for n, f in inspect.getmembers(queries, inspect.isfunction)
        if f.__module__ == queries.__name__ and not n.startswith("_") and n not in hidden
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="svcmaturity", description="Run a service-maturity job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--output")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session("svcmaturity")
    result = getattr(queries, args.job)(spark, args.tables_dir.rstrip("/"))
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

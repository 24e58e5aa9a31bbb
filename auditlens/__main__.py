"""Run one job from the command line, for example under ``spark-submit``.

    python -m auditlens service_usage s3a://bucket/tables --out s3a://bucket/reports/usage
    python -m auditlens access_key_investigation /data/tables --param access_key_id=AKIA... --show 50

The job's result is written to ``--out`` (Parquet by default, or JSON or
CSV), or shown on the console.  ``--param name=value`` passes job
parameters (dates as ``YYYY-MM-DD``, integers as digits).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from auditlens.plans import jobs


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables"]
    )


def _value(text: str):
    return int(text) if text.lstrip("-").isdigit() else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m auditlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("tables", help="folder holding log_files.parquet, log_objects.parquet, zone_inventory.parquet")
    parser.add_argument("--out", help="where to write the result; shown on the console when omitted")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is omitted")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"auditlens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables, **{k: _value(v) for k, v in params.items()})
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True).option("escape", '"')
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

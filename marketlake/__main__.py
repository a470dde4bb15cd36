"""Run one job from the command line.

    python -m marketlake JOB SOURCE_DIR [--date YYYY-MM-DD] [--out PATH] [--master URL]

JOB is any job of ``marketlake.plans`` (for example ``nightly_refresh``,
``stage_delivery`` or ``kpi_gmv_orders``).  The result is shown, or written as
Parquet to ``--out``.  ``--date`` is passed to the jobs that take a delivery
date (staging loads and the date resolution).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlake.plans import analytics, changes, files, ingest, insights, quality, questions, rows
from marketlake.session import build_session

MODULES = (ingest, analytics, questions, insights, quality, rows, files, changes)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketlake", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--date", default=None)
    parser.add_argument("--out", default=None)
    parser.add_argument("--master", default=None)
    parser.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(master=args.master) if args.master else build_session()
    kwargs = {"requested": args.date} if args.date and "requested" in inspect.signature(job).parameters else {}
    df = job(spark, args.source_dir, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

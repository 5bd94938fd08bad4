"""Command line: run one job over a landing folder and show or save its result.

    python -m martkit customer_360 /data/landed
    python -m martkit build_all_models /data/landed
    python -m martkit product_feedback /data/landed --out /data/exports/product_feedback

Jobs are looked up by name in the ``martkit.jobs`` modules.
"""

from __future__ import annotations

import argparse
import sys

from martkit.jobs import builds, core, learning, reports, streams
from martkit.session import build_session

MODULES = (core, reports, builds, streams, learning)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. customer_360 or build_all_models")
    parser.add_argument("source_dir", help="folder holding <source>.parquet for every landed source")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    spark = build_session(f"martkit-{args.job}")
    result = find_job(args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

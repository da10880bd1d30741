"""Run one job from the command line.

    python -m paysift <job> <tables_dir> [--master local[8]] [--out PATH] [--show N]

The job's result is shown, and written as Parquet when --out is given.
"""

from __future__ import annotations

import argparse
import inspect

from paysift.plans import jobs
from paysift.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, callable)
            if not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def main(argv: list[str] | None = None) -> None:
    found = available_jobs()
    ap = argparse.ArgumentParser(prog="python -m paysift", description="Run one paysift job.")
    ap.add_argument("job", choices=sorted(found))
    ap.add_argument("tables_dir")
    ap.add_argument("--master", default=None)
    ap.add_argument("--out", default=None, help="write the result here as Parquet")
    ap.add_argument("--show", type=int, default=20)
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    result = found[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

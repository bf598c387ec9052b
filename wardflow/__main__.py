"""Command line: run one job over a folder of tables.

    python -m wardflow list
    python -m wardflow <job> <folder> [--show N] [--out PATH] [--master local[8]]

Without --out the first rows are printed; with --out the whole result is
written there as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wardflow import jobs
from wardflow.streaming import jobs as stream_jobs


# Helpers of the job modules that are not jobs themselves.
HELPERS = {"records", "seeds", "silver_frame", "written_silver", "seeded_store", "run_silver_replay"}


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in vars(module).items():
            if (name.startswith("_") or name in HELPERS or not inspect.isfunction(fn)
                    or fn.__module__ != module.__name__):
                continue
            params = [n for n, p in inspect.signature(fn).parameters.items()
                      if p.default is inspect.Parameter.empty]
            if params == ["spark", "source_dir"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wardflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    registry = available()
    if args.job == "list":
        for name, fn in sorted(registry.items()):
            doc = inspect.getdoc(fn) or ""
            print(f"{name:32} {doc.splitlines()[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error("unknown job or missing folder; try: python -m wardflow list")
    from wardflow.session import build_session
    spark = build_session(args.master)
    df = registry[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

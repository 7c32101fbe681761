"""Run one named job from the command line.

    python -m hirescope <job> <source_dir> [--out PATH] [--show N]

``job`` is any function of :mod:`hirescope.plans.queries`, :mod:`hirescope.plans.jobs`
or :mod:`hirescope.plans.streams` that takes a session and a source folder. With
``--out`` the result is written there as Parquet (replacing what was there);
otherwise its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from hirescope.plans import jobs, queries, streams


def available() -> dict:
    found = {}
    for module in (queries, jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "source_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    table = available()
    parser = argparse.ArgumentParser(prog="hirescope", description="Run a hirescope job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("source_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"hirescope-{args.job}").getOrCreate()
    result = table[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

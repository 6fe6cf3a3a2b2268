"""Run one job from the command line and write its result.

    spark-submit --py-files pinloom.zip pinloom/cli.py JOB DATASET_FOLDER OUTPUT [--format parquet] [--show N]

JOB is the name of a job in ``pinloom.plans`` (for example ``category_summary``
or ``refresh_serving_table``). The result is written to OUTPUT, which must not
exist yet, in the given format; ``--show`` also prints the first N rows.
"""

from __future__ import annotations

import argparse
import inspect

from pinloom.plans import archive, intake, messages, records, serving, streams

MODULES = (records, messages, archive, intake, serving, streams)


def jobs() -> dict:
    """Every public ``(spark, folder)`` job of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            named = [p.name for p in params[:2]] == ["spark", "folder"]
            if named and all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("folder", help="dataset folder holding the pin_*.parquet tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=0)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"pinloom-{args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.folder)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    if args.show:
        spark.read.format(args.format).load(args.output).show(args.show, truncate=60)


if __name__ == "__main__":
    main()

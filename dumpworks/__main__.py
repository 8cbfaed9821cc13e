"""Run one job over a folder of dump tables and write its result as Parquet.

    spark-submit --py-files dumpworks.zip dumpworks/__main__.py <job> <dump folder> <output folder>
    python -m dumpworks --list

Jobs are the ``(spark, folder)`` functions of ``dumpworks.plans``; the result
replaces any earlier output and is refused when the output lies inside the input.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from dumpworks.plans import custom, fares, markets, ngrams, quality, songs, stations, wiki
from dumpworks.plans.sinks import refuse_inside

MODULES = (markets, fares, ngrams, songs, stations, wiki, quality, custom)


def jobs() -> dict[str, object]:
    """Every public ``(spark, folder)`` job of the plan modules, by name."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                out[name] = fn
    return out


def main() -> None:
    parser = argparse.ArgumentParser(prog="dumpworks", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.folder or not args.output:
        parser.error("give a job from --list, a dump folder and an output folder")
    refuse_inside(args.output, [args.folder])
    spark = SparkSession.builder.appName(f"dumpworks {args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    available[args.job](spark, args.folder).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

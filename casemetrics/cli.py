"""Command line: run a report job, or write one analysis to Parquet.

    spark-submit --py-files casemetrics.zip casemetrics/cli.py death_report_job /data/cases /data/reports
    python -m casemetrics query continent_death_pct /data/cases /data/out/continent

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory and
``spark.checkpoint.dir`` are whatever ``spark-submit`` or the cluster configuration sets.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from casemetrics.plans import countries, feed, jobs, lines, linked, outbreaks, panel, population, snapshot, storage, streams, world
from casemetrics.sources import case_files

JOB_NAMES = [
    "snapshot_staging_job", "death_report_job", "infection_report_job", "recovery_report_job",
    "global_trend_job", "state_drilldown_job", "text_death_pct_job", "sql_report_job",
    "layout_enrichment_job", "country_dimension_job", "country_indicators_job", "country_history_job",
    "forecast_backtest_job",
]


def analyses() -> dict:
    """Every public analysis of the ``plans`` modules taking (spark, data_dir, ...)."""
    found = {}
    for module in (panel, countries, outbreaks, population, linked, world, snapshot, feed, lines, storage, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            takes_tables = [p.name for p in params[:2]] == ["spark", "data_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            returns_frame = signature.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_tables and rest_optional and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="casemetrics", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in JOB_NAMES:
        job = sub.add_parser(name, help=inspect.getdoc(getattr(jobs, name)).splitlines()[0])
        job.add_argument("data_dir", help="folder holding the input tables")
        job.add_argument("output_dir", help="folder for the written datasets")
    query = sub.add_parser("query", help="write one analysis to Parquet")
    query.add_argument("name", choices=sorted(analyses()))
    query.add_argument("data_dir", help="folder holding the input tables")
    query.add_argument("output", help="Parquet folder to replace with the result")
    load = sub.add_parser("load", help="store a published CSV file as one of the tables")
    load.add_argument("table", choices=sorted(case_files.HEADINGS))
    load.add_argument("path", help="CSV file or folder")
    load.add_argument("data_dir", help="folder holding the tables")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"casemetrics-{args.command}").getOrCreate()
    if args.command == "query":
        analyses()[args.name](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    elif args.command == "load":
        case_files.load_case_file(spark, args.path, args.table, args.data_dir)
    else:
        getattr(jobs, args.command)(spark, args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()

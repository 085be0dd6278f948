"""Run one report or job from the command line.

    python -m martlake sales_monthly hdfs:///landing/shop --output hdfs:///reports/sales_monthly
    python -m martlake headline_measures /data/shop --show 20

The session takes its cluster settings from the environment (``spark-defaults.conf``
or ``PYSPARK_SUBMIT_ARGS``).

Dashboard queries take filters on any field of the model: a value, several of them, or a range without its end.

    python -m martlake overview_kpis /data/shop --filter city=Delhi --filter city=Mumbai --filter year=2023..2025

The query name is any public function of :mod:`martlake.catalog`.  With
``--output`` the result is written as Parquet (replacing earlier output);
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from martlake import catalog


def available() -> list[str]:
    return sorted(
        name
        for name, fn in vars(catalog).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == catalog.__name__
    )


def read_filters(given: list[str]) -> dict[str, list | tuple]:
    """``field=value`` and ``field=low..high`` as filters; values of one field add up, and an empty one means no value."""
    filters: dict[str, list | tuple] = {}
    for text in given:
        field, _, value = text.partition("=")
        if ".." in value:
            low, high = value.split("..", 1)
            filters[field] = (low or None, high or None)
        else:
            filters.setdefault(field, []).append(value or None)
    return filters


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martlake", description="Run a martlake report or job.")
    parser.add_argument("query", choices=available())
    parser.add_argument("source_dir", help="folder holding one <feed>.parquet per raw feed")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--filter", action="append", default=[], help="field=value or field=low..high, for dashboard queries")
    parser.add_argument("--by", action="append", default=[], help="an attribute, for measures_by_attribute")
    args = parser.parse_args(argv)
    function = getattr(catalog, args.query)
    options = {k: v for k, v in (("filters", read_filters(args.filter)), ("attributes", args.by)) if v}
    if unknown := set(options) - set(inspect.signature(function).parameters):
        parser.error(f"{args.query} takes no {' or '.join(sorted(unknown))}")

    spark = SparkSession.builder.appName(f"martlake-{args.query}").getOrCreate()
    result = function(spark, args.source_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

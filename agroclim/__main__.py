"""Run one job from the command line.

    spark-submit --py-files agroclim.zip -m agroclim full_refresh s3a://bucket/weather --store s3a://bucket/warehouse
    python -m agroclim yearly_weather_summary /data/weather --out /data/reports/yearly

Writes the job's result as Parquet to ``--out``, or prints up to ``--show`` rows.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from agroclim.plans import api, ingest, loads, weather, yields
from agroclim.streaming import requests as request_stream
from agroclim.streaming import stations as station_stream
from agroclim.streaming import yields as yield_stream

_MODULES = (ingest, loads, weather, yields, api, station_stream, yield_stream, request_stream)


def jobs() -> dict:
    """Every job taking ``(spark, folder)``, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
            params = list(signature.parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"] and returns_frame:
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="agroclim", description="Run one agroclim job over a folder of tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--store", help="snapshot store root for jobs that write tables")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=40, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"agroclim-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    job = available[args.job]
    kwargs = {"store_root": args.store} if args.store and "store_root" in inspect.signature(job).parameters else {}
    result = job(spark, args.folder, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

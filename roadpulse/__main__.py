"""Run one plan and write its result as Parquet.

    spark-submit --py-files roadpulse.zip -m roadpulse batch.trip_metrics /data/tables /data/out/trips
    python -m roadpulse streams.trip_job_tables /data/tables /data/out/trip_table --master local[8]

The plan is ``<module>.<function>`` from ``roadpulse.plans`` (``batch``, ``streams``, ``outputs``);
every plan takes the tables folder and returns a DataFrame.
"""

from __future__ import annotations

import argparse
import importlib

from roadpulse.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("plan", help="module.function under roadpulse.plans, e.g. batch.trip_metrics")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder to write the result to (Parquet, overwritten)")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    module_name, function_name = args.plan.rsplit(".", 1)
    plan = getattr(importlib.import_module(f"roadpulse.plans.{module_name}"), function_name)
    spark = build_session(args.master, app_name=f"roadpulse {args.plan}")
    plan(spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()

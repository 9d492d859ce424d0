"""Run one job from the command line (also under spark-submit).

    python -m framewise --list
    python -m framewise clean_detections /data/tables --output /data/out/clean
    python -m framewise load /data/new --store /data/store
    spark-submit --py-files framewise.zip framewise/__main__.py objects_by_class /data/tables

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (replacing that folder).

``load`` reads detection CSV files with a header, adds the detections that the store
does not know yet and merges them into its final table.
"""

from __future__ import annotations

import argparse
import sys

from framewise.plans import queries
from framewise.plans.store import Store, publish_new_detections
from framewise.session import build_session
from framewise.sources.detections import detection_text, read_detections_csv


def jobs() -> dict[str, object]:
    """Job name to its function of (spark, tables folder)."""
    return {name[len("run_"):]: getattr(queries, name) for name in dir(queries) if name.startswith("run_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="framewise", description="Run a framewise job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, for example clean_detections")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--store", help="folder of the store that the job 'load' adds to")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", help="Spark master (default: the one spark-submit provides)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job == "load" and args.tables and args.store:
        spark = build_session(args.master, "framewise-load")
        text = detection_text(read_detections_csv(spark, args.tables))
        print(f"{publish_new_detections(Store(spark, args.store), text)} new detections")
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = build_session(args.master, f"framewise-{args.job}")
    result = available[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

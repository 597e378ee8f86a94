"""Command line: run one job over a folder of tables.

    python -m staffline hires_by_quarter /data/hiring --year 2020
    python -m staffline load_csv_files /landing --warehouse /warehouse
    python -m staffline hires_by_quarter /warehouse
    python -m staffline backup_entities /warehouse --snapshots /backup
    python -m staffline restore_entities /backup --warehouse /warehouse
    python -m staffline --list

The folder holds ``<table>.parquet`` tables, or is a warehouse that a load or ingest has
written. Jobs that write tables, snapshots or exports do so where ``--warehouse``,
``--snapshots`` and ``--exports`` say, or in a new folder under the checkpoint folder.
Without ``--output`` the result is printed; with it, the result is written there as
Parquet (replacing what the folder held).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from staffline.jobs import loads, migration, reports, storage

# Options that only some jobs take, with the parameters that they set.
OPTIONS = {"warehouse": "warehouse_root", "snapshots": "snapshot_root", "exports": "export_root", "year": "year"}


def available_jobs() -> dict:
    """Every job function taking ``(spark, source_dir)``, by name."""
    found = {}
    for module in (reports, loads, storage, migration):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="staffline", description="Run a staffline job.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet tables, a warehouse, snapshots to restore, or <entity>/ folders of CSV files")
    parser.add_argument("--warehouse", help="folder of the tables that the job writes")
    parser.add_argument("--snapshots", help="folder of the Avro snapshots that the job writes")
    parser.add_argument("--exports", help="folder of the reports that the job exports")
    parser.add_argument("--year", type=int, help="year of a report")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if not args.source_dir:
        parser.error("source_dir is required")
    options = {parameter: getattr(args, name) for name, parameter in OPTIONS.items() if getattr(args, name) is not None}
    unknown = set(options) - set(inspect.signature(jobs[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} takes no --{' or --'.join(name for name, parameter in OPTIONS.items() if parameter in unknown)}")
    spark = SparkSession.builder.appName(f"staffline-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

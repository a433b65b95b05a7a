"""Command line: run the pipeline steps against a warehouse.

    python -m tillroll --warehouse /warehouse/retail --landing /landing/today \\
        --exports /exports/retail [--steps setup processing rfm sales] [--force]

Steps run in the fixed order setup, processing, rfm, sales; when the
warehouse is already populated, the others are skipped unless --force.
A new warehouse can start from a folder of stored_* Parquet tables with
--seed-tables.
"""

from __future__ import annotations

import argparse

from tillroll.plans.jobs import STEPS, run_all_steps
from tillroll.session import build_session
from tillroll.sources.landing import scan_landing_files
from tillroll.sources.warehouse import Warehouse, from_table_folder


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description="Retail sales pipeline on Spark")
    parser.add_argument("--warehouse", required=True, help="root folder of the versioned warehouse")
    parser.add_argument("--landing", required=True, help="folder of landed .csv / .xlsx exports")
    parser.add_argument("--exports", required=True, help="folder for CSV exports")
    parser.add_argument("--steps", nargs="+", default=list(STEPS), choices=STEPS)
    parser.add_argument("--force", action="store_true", help="run the steps even if the warehouse is populated")
    parser.add_argument("--seed-tables", help="folder of stored_* Parquet tables for a new warehouse")
    parser.add_argument("--checkpoint-dir", help="shared folder for staged tables, if the cluster sets none")
    parser.add_argument("--as-of", help="date to score customers at, yyyy-mm-dd (default: today)")
    args = parser.parse_args(argv)

    spark = build_session("tillroll")
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.seed_tables:
        warehouse = from_table_folder(spark, args.warehouse, args.seed_tables)
    else:
        warehouse = Warehouse.open_or_create(spark, args.warehouse)
    raw = scan_landing_files(spark, args.landing)
    run_all_steps(warehouse, raw, args.exports, steps=args.steps, force=args.force,
                  as_of=args.as_of).show(truncate=False)


if __name__ == "__main__":
    main()

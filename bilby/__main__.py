"""Run one analysis from the command line.

    python -m bilby <query> <tables folder> [--out PATH] [--format csv|parquet|show]

``<query>`` is a function of ``bilby.plans`` taking ``(spark, root)``, for example
``topics.team_popularity`` or ``sales.weekly_price``. Without ``--out`` the first rows
are printed.
"""

from __future__ import annotations

import argparse
import importlib

from bilby.session import build_session
from bilby.sources.files import write_csv


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="bilby")
    p.add_argument("query", help="module.function under bilby.plans, e.g. topics.team_popularity")
    p.add_argument("root", help="folder holding <table>.parquet files")
    p.add_argument("--out", help="output folder")
    p.add_argument("--format", default="parquet", choices=["csv", "parquet", "show"])
    p.add_argument("--master", default="local[*]")
    p.add_argument("--mode", default="errorifexists", help="write mode for an existing output (e.g. overwrite)")
    args = p.parse_args(argv)
    module, _, name = args.query.rpartition(".")
    fn = getattr(importlib.import_module(f"bilby.plans.{module}"), name)
    spark = build_session(master=args.master)
    df = fn(spark, args.root)
    if args.out is None or args.format == "show":
        df.show(50, truncate=False)
    elif args.format == "csv":
        write_csv(df, args.out, mode=args.mode)
    else:
        df.write.mode(args.mode).parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()

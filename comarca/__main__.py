"""Run one plan from the command line and write its result.

    python -m comarca plans.sales_load.sales_file_load --data /data/raw --out /data/staging

On a cluster, call :func:`main` from a small script submitted with
``spark-submit --py-files comarca.zip``.

The plan is named by its import path below ``comarca``; it is called as
``plan(spark, data)`` and its DataFrame is written as Parquet to ``--out``
(or shown when ``--out`` is omitted).
"""

from __future__ import annotations

import argparse
import importlib

from comarca.session import build_session


def resolve(path: str):
    module, _, name = path.rpartition(".")
    return getattr(importlib.import_module(f"comarca.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="comarca")
    parser.add_argument("plan", help="import path below comarca, e.g. plans.stock.average_cost_snapshots")
    parser.add_argument("--data", required=True, help="folder holding the raw tables (<name>.parquet)")
    parser.add_argument("--out", help="output folder (Parquet); omitted: print the first rows")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"comarca {args.plan}", master=args.master)
    df = resolve(args.plan)(spark, args.data)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()

"""Command-line runner for the plans.

    python -m skewer customer_reports.age_gender_spend --data /data/sf0.1 --show 20
    python -m skewer customer_reports.age_gender_spend --data /data/sf0.1 --out /out/report
    python -m skewer spatial_jobs.run_point_rect_join --data /data/sf0.1 /out/pairs

``MODULE.FUNCTION`` names a function in ``skewer.plans``. Query functions
``(spark, data_dir)`` return a DataFrame, which is shown or written as
Parquet; ``run_*`` jobs take further folder arguments and write themselves.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from skewer.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skewer")
    parser.add_argument("target", help="MODULE.FUNCTION under skewer.plans")
    parser.add_argument("extra", nargs="*", help="further folder arguments of a run_* job")
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--out", help="write the query result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.target.rpartition(".")
    if not module_name:
        parser.error("target must be MODULE.FUNCTION")
    func = getattr(importlib.import_module(f"skewer.plans.{module_name}"), func_name)
    spark = get_session(master=args.master)
    result = func(spark, args.data, *args.extra)
    if args.out and hasattr(result, "write"):
        result.write.parquet(args.out)
    elif hasattr(result, "show"):
        result.show(args.show, truncate=False)
    else:
        print(result)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run one job on an export folder, or a full refresh from delivered files.

    python -m ledgerline list
    python -m ledgerline run mrr_over_time /data/export --as-of 2027-01-01 --show 20
    python -m ledgerline run feature_pairs /data/export --out /data/reports/feature_pairs
    python -m ledgerline refresh --warehouse /data/warehouse --accounts a.csv --subscriptions s.csv \\
        --feature-usage u.csv --support-tickets t.csv --churn-events c.csv --as-of 2027-01-01
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from ledgerline import jobs
from ledgerline.session import build_session


def _job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        signature = inspect.signature(fn)
        params = list(signature.parameters)
        returns = signature.return_annotation
        required = [p for p in list(signature.parameters.values())[2:] if p.default is inspect.Parameter.empty]
        if params[:2] == ["spark", "folder"] and not required and returns in ("DataFrame", DataFrame):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs that run on an export folder")
    run = sub.add_parser("run", help="run one job on an export folder")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--as-of", dest="as_of")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20)
    refresh = sub.add_parser("refresh", help="full refresh from delivered CSV files")
    refresh.add_argument("--warehouse", required=True)
    for table in ("accounts", "subscriptions", "feature-usage", "support-tickets", "churn-events"):
        refresh.add_argument(f"--{table}", required=True)
    refresh.add_argument("--as-of", dest="as_of")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return 0
    spark = build_session(master=args.master)
    if args.command == "run":
        fn = getattr(jobs, args.job)
        kwargs = {}
        if args.as_of and "as_of" in inspect.signature(fn).parameters:
            kwargs["as_of"] = args.as_of
        df = fn(spark, args.folder, **kwargs)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    from ledgerline.plans.pipeline import full_refresh
    from ledgerline.sources.warehouse import Warehouse

    inputs = {
        "accounts": args.accounts,
        "subscriptions": args.subscriptions,
        "feature_usage": args.feature_usage,
        "support_tickets": args.support_tickets,
        "churn_events": args.churn_events,
    }
    full_refresh(spark, inputs, Warehouse(spark, args.warehouse), args.as_of).show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run a report or a batch job on a data folder.

    python -m salonlens report coupon_performance /data/shop --show 20
    python -m salonlens report web_kpis /data/shop --out /shared/out/web_kpis
    python -m salonlens refresh /data/shop /shared/marts
    python -m salonlens nightly /data/shop /shared/warehouse
    python -m salonlens dashboard /data/shop /shared/marts     (figures under /shared/marts/figures)
"""

from __future__ import annotations

import argparse
import sys

from salonlens.plans import dashboard, ingest, marts, reports, web
from salonlens.session import get_session

JOB_MODULES = [reports, web, ingest]


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salonlens", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name")
    rep.add_argument("data_dir")
    rep.add_argument("--out", help="write the result as Parquet here instead of showing it")
    rep.add_argument("--show", type=int, default=20)
    for cmd in ("refresh", "nightly", "dashboard"):
        p = sub.add_parser(cmd)
        p.add_argument("data_dir")
        p.add_argument("target", help="marts folder (refresh, dashboard) or warehouse folder (nightly)")
    args = parser.parse_args(argv)

    spark = get_session(master=args.master)
    if args.command == "report":
        df = find_job(args.name)(spark, args.data_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "refresh":
        marts.refresh_marts(spark, args.data_dir, marts_dir=args.target).show(100, truncate=False)
    elif args.command == "nightly":
        marts.nightly_refresh(spark, args.data_dir, warehouse=args.target).show(500, truncate=False)
    else:
        marts.refresh_marts(spark, args.data_dir, marts_dir=args.target).collect()
        dashboard.dashboard_load(
            spark, args.data_dir, marts_dir=args.target, figures_dir=f"{args.target}/figures"
        ).show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

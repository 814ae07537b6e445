"""Command line for the three jobs.

    python -m kpiforge game-kpis --games G --sessions S --out O [--format csv]
    python -m kpiforge retail-reports --log LOG_FOLDER --out OUT_FOLDER
    python -m kpiforge generate --out OUT_FOLDER --games 50 --sessions 100000 --seed 0 --as-of 2026-12-01

On a cluster, zip the package and submit this file:
    spark-submit --py-files kpiforge.zip kpiforge/__main__.py game-kpis ...
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="kpiforge")
    sub = parser.add_subparsers(dest="job", required=True)
    kpis = sub.add_parser("game-kpis", help="clean the catalog and sessions and write the three KPIs")
    kpis.add_argument("--games", required=True)
    kpis.add_argument("--sessions", required=True)
    kpis.add_argument("--out", required=True)
    kpis.add_argument("--format", default="csv", choices=["csv", "parquet"])
    retail = sub.add_parser("retail-reports", help="answer the four retail questions from a purchase log")
    retail.add_argument("--log", required=True)
    retail.add_argument("--out", required=True)
    gen = sub.add_parser("generate", help="write a games catalog and session records as CSV")
    gen.add_argument("--out", required=True)
    gen.add_argument("--games", type=int, default=50)
    gen.add_argument("--sessions", type=int, default=100_000)
    gen.add_argument("--seed", type=int, default=0)
    gen.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> dict[str, str]:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    from kpiforge.session import build_session

    spark = build_session(args.master)
    if args.job == "game-kpis":
        from kpiforge.plans.game_kpis import run_game_kpis

        written = run_game_kpis(spark, args.games, args.sessions, args.out, fmt=args.format)
    elif args.job == "retail-reports":
        from kpiforge.plans.retail_reports import run_retail_reports_from_files

        written = run_retail_reports_from_files(spark, args.log, args.out)
    else:
        from kpiforge.plans.generate import run_generate_datasets

        written = run_generate_datasets(spark, args.out, args.games, args.sessions, args.seed, args.as_of)
    print(json.dumps(written))
    return written


def cli() -> int:
    """Console entry point: run the job and exit with status 0."""
    main()
    return 0


if __name__ == "__main__":
    sys.exit(cli())

"""Command line: ``python -m orderlens --tables DIR --out DIR [stage ...]``.

Stages are ``dimensions`` (seed lines to regions, systems and types),
``orders`` (dump lines to de-duplicated orders and a quarantine) and
``summary`` (the two-sided summary); with none given, all three run,
always in that order. Input tables are read from ``--tables``
(``seed_lines.parquet`` and ``order_lines.parquet``).
"""

from __future__ import annotations

import argparse

from orderlens.plans.pipeline import STAGES, run_pipeline
from orderlens.session import build_session
from orderlens.sources import tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("stages", nargs="*", help=f"any of {', '.join(STAGES)} (default: all)")
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="folder for the output tables")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    stages = args.stages or list(STAGES)
    unknown = sorted(set(stages) - set(STAGES))
    if unknown:
        parser.error(f"unknown stages: {', '.join(unknown)}")
    spark = build_session(args.master)
    seed = tables.seed_lines(spark, args.tables) if "dimensions" in stages else None
    lines = tables.order_lines(spark, args.tables) if "orders" in stages else None
    for name, path in run_pipeline(spark, seed, lines, args.out, stages).items():
        print(f"{name}\t{path}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

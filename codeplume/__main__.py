"""Command line: run the whole report.

    python -m codeplume ENTITY_CSV|none LINECOUNT_CSV|none CPD_XML_GLOB_OR_LIST|none OUTPUT_DIR [PREFIX]
        [--history HISTORY] [--format parquet|csv] [--max-level N] [--master URL]

Sources may also be Parquet tables.  The duplication reports are a glob, a
comma-separated list, or ``none``.  ``FILE_METRICS_MAX_LEVEL`` in the
environment sets the hierarchy depth when ``--max-level`` is not given.  The
exit status is 1 when no source is present or every executed task failed.
"""

from __future__ import annotations

import argparse
import logging
import os
import sys

from codeplume.operators.hierarchy import DEFAULT_MAX_LEVEL
from codeplume.plans.report import ReportConfig, run_report
from codeplume.session import build_session


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="python -m codeplume", description="Code-metrics report on Spark.")
    p.add_argument("entities", help="entity-metrics export (CSV or Parquet), or none")
    p.add_argument("linecounts", help="line-count table (CSV or Parquet), or none")
    p.add_argument("cpd_reports", help="duplication report XML files: glob or comma list, or none")
    p.add_argument("output", help="output folder")
    p.add_argument("prefix", nargs="?", default="", help="path prefix stripped from every file path")
    p.add_argument("--history", default=None, help="nightly metric history (CSV or Parquet)")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the output tables")
    p.add_argument("--max-level", type=int, default=None, help="deepest level of the directory hierarchy")
    p.add_argument("--master", default=None, help="Spark master, for local runs")
    return p.parse_args(argv)


def max_level_from(args: argparse.Namespace) -> int:
    if args.max_level is not None:
        level = args.max_level
    else:
        raw = os.environ.get("FILE_METRICS_MAX_LEVEL", str(DEFAULT_MAX_LEVEL))
        try:
            level = int(raw)
        except ValueError:
            raise SystemExit(f"FILE_METRICS_MAX_LEVEL must be an integer, not {raw!r}")
    return DEFAULT_MAX_LEVEL if level < 0 else level


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="[%(levelname)s] %(message)s")
    args = parse_args(sys.argv[1:] if argv is None else argv)
    config = ReportConfig(
        output=args.output,
        entities=args.entities,
        linecounts=args.linecounts,
        cpd_reports=args.cpd_reports,
        history=args.history,
        prefix=args.prefix,
        max_level=max_level_from(args),
        output_format=args.format,
    )
    spark = build_session(args.master)
    outcome = run_report(spark, config)
    for r in outcome.results:
        level = logging.ERROR if r.executed and not r.success else logging.INFO
        logging.log(level, "task=%s executed=%s success=%s outputs=%d message=%s", r.name, r.executed, r.success, len(r.outputs), r.message)
    if outcome.status_path is None:
        logging.error("no valid inputs found")
    return outcome.exit_code


if __name__ == "__main__":
    raise SystemExit(main())

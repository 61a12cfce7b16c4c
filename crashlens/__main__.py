"""Command line: run the ten-analysis report, or any single query, over a folder of extracts.

    python -m crashlens report --extracts /data/extracts --out /data/reports --format csv
    spark-submit --py-files crashlens.zip crashlens/__main__.py report --extracts ... --out ...
    python -m crashlens report --extract-format csv --table crash_units=/in/units_2024.csv ... --folder 1=/out/males ...
    python -m crashlens query fatal_no_airbag_makes --extracts /data/extracts --show 20
    python -m crashlens query crash_report_latest --extracts /data/extracts --out /data/current --format parquet
    python -m crashlens list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crashlens import jobs
from crashlens.session import build_session
from crashlens.sources.sinks import FORMATS, write_result


def _queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def _pair(text: str) -> tuple[str, str]:
    name, equals, path = text.partition("=")
    if not (name and equals and path):
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=PATH")
    return name, path


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master; omit under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="run the ten analyses and write each to its own folder")
    report.add_argument("--extracts", help="folder with one file per extract, named after its table")
    report.add_argument("--extract-format", default="parquet", choices=("parquet", "csv"))
    report.add_argument("--table", type=_pair, action="append", default=[], metavar="TABLE=PATH", help="where one extract lies")
    report.add_argument("--out", help="folder that receives one sub-folder per analysis")
    report.add_argument("--folder", type=_pair, action="append", default=[], metavar="NUMBER=PATH", help="output folder of one analysis")
    report.add_argument("--part-files", action="store_true", help="let large results have several part files")
    report.add_argument("--format", default="csv", choices=FORMATS)
    report.add_argument("--only", type=int, nargs="*", help="analysis numbers to run (default: all)")

    query = sub.add_parser("query", help="run one query")
    query.add_argument("name", help="query name, see 'list'")
    query.add_argument("--extracts", required=True)
    query.add_argument("--out", help="write the result to this folder instead of printing it")
    query.add_argument("--format", default="parquet", choices=FORMATS)
    query.add_argument("--show", type=int, default=20, help="rows to print when not writing")

    sub.add_parser("list", help="list the query names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_queries())))
        return 0

    spark = build_session(args.master)
    if args.command == "report":
        from crashlens.plans.report_job import ANALYSES, run_report
        from crashlens.sources.extracts import CrashExtracts

        run = run_report(
            CrashExtracts(spark, args.extracts, args.extract_format, dict(args.table)),
            args.out,
            args.format,
            single_file=not args.part_files,
            only=set(args.only or []) or None,
            out_folders={int(number): path for number, path in args.folder},
        )
        for analysis in ANALYSES:
            if analysis.number in run.rows_written:
                summary = run.summaries[analysis.number]
                shown = summary if not hasattr(summary, "columns") else f"table in {run.folders[analysis.number]}"
                print(f"{analysis.number:2d} {analysis.name}: {run.rows_written[analysis.number]} rows; {shown}")
        return 0

    available = _queries()
    if args.name not in available:
        print(f"unknown query {args.name!r}; try 'list'", file=sys.stderr)
        return 2
    result = available[args.name](spark, args.extracts)
    if args.out:
        write_result(result, args.out, args.format, single_file=False)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""The command line runs queries and the report."""

import os
import tempfile

from crashlens.__main__ import main
from crashlens.sources.sinks import write_result


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "fatal_no_airbag_makes" in names and "crash_analysis_report" in names


def test_query_writes_result(spark, sf0001, scratch):
    out = os.path.join(tempfile.mkdtemp(dir=scratch), "result")
    assert main(["query", "colour_unit_ranking", "--extracts", sf0001, "--out", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 10


def test_report_prints_summaries(spark, sf0001, scratch, capsys):
    out = tempfile.mkdtemp(dir=scratch)
    assert main(["report", "--extracts", sf0001, "--out", out, "--only", "3", "5"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert [line.split()[:2] for line in lines] == [["3", "fatal_no_airbag_makes:"], ["5", "non_female_licence_states:"]]


def test_report_reads_and_writes_named_paths(spark, sf0001, scratch, capsys):
    home = tempfile.mkdtemp(dir=scratch)
    write_result(spark.read.parquet(f"{sf0001}/crash_units.parquet"), f"{home}/rows.txt", "csv")
    options = ["--extract-format", "csv", "--table", f"crash_units={home}/rows.txt", "--folder", f"6={home}/makes"]
    assert main(["report", *options, "--only", "6"]) == 0
    assert spark.read.csv(f"{home}/makes", header=True).columns == ["veh_make_id", "total_casualties_count"]


def test_unknown_query_is_an_error(sf0001):
    assert main(["query", "no_such_query", "--extracts", sf0001]) == 2

"""Readers and writers: exact round trips, one part file, overwrite, and the report job."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schema as S
from crashlens.sources import sinks
from crashlens.sources.extracts import CrashExtracts, MissingColumnsError, read_csv_extract
from tests.helpers import as_bag, duck

DAMAGE_SCHEMA = T.StructType(
    [T.StructField("crash_id", T.LongType()), T.StructField("damaged_property", T.StringType())]
)
# Made-up damage rows covering NULL, empty text, outer blanks, quotes, commas, accents and line breaks.
ODD_DAMAGES = [
    (1, None),
    (2, ""),
    (3, " NONE"),
    (4, 'a "quoted", text'),
    (5, "café, ñ"),
    (6, "line\nbreak"),
    (None, "x"),
    (7, "  "),
    (8, '"'),
    (8, '"'),
]


def _data_files(folder):
    return [f for f in os.listdir(folder) if f.startswith("part-")]


@pytest.mark.parametrize("fmt", sinks.FORMATS)
def test_export_round_trips_exactly_into_one_file(spark, scratch, fmt):
    df = spark.createDataFrame(ODD_DAMAGES, DAMAGE_SCHEMA).repartition(3)
    folder = tempfile.mkdtemp(dir=scratch, prefix=f"export-{fmt}-")
    first = spark.createDataFrame([(99, "stale")], DAMAGE_SCHEMA)
    sinks.export_table(spark, first, folder, fmt)
    back = sinks.export_table(spark, df, folder, fmt)
    assert as_bag(back.collect()) == as_bag(ODD_DAMAGES)
    assert len(_data_files(folder)) == 1
    assert back.schema == DAMAGE_SCHEMA


def test_export_of_damage_extract(spark, scratch, sf001):
    damages = CrashExtracts(spark, sf001).damages
    for fmt in sinks.FORMATS:
        back = sinks.export_table(spark, damages, os.path.join(scratch, f"damages-{fmt}"), fmt)
        assert as_bag(back.collect()) == as_bag(duck(sf001).sql("SELECT * FROM crash_damages").fetchall())


def test_csv_extract_binds_by_name_and_keeps_text(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch, prefix="csv-")
    path = os.path.join(folder, "damages.csv")
    # Made-up extract: columns reordered, an extra column, a quoted empty text and an unquoted NULL.
    with open(path, "w", encoding="utf-8") as out:
        out.write('damaged_property,note,crash_id\n')
        out.write('" NONE","x",0001\n')
        out.write('"",,2\n')
        out.write(',"y",3\n')
        out.write('"FENCE, ""WOOD""",,NA\n')
    got = read_csv_extract(spark, path, S.DAMAGES).collect()
    assert [tuple(r) for r in got] == [(1, " NONE"), (2, ""), (3, None), (None, 'FENCE, "WOOD"')]


def test_csv_extract_requires_declared_columns(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch, prefix="csv-")
    path = os.path.join(folder, "units.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("crash_id,unit_nbr\n1,1\n")
    with pytest.raises(MissingColumnsError):
        read_csv_extract(spark, path, S.UNITS)


def test_csv_extract_folder_loads_all_tables(spark, scratch, sf0001):
    parquet = CrashExtracts(spark, sf0001)
    folder = tempfile.mkdtemp(dir=scratch, prefix="csv-extracts-")
    for name in S.ALL_TABLES:
        table = parquet.table(name)
        reordered = table.select(*reversed(table.columns))
        sinks.write_result(reordered, os.path.join(folder, f"{name}.csv"), "csv")
    csv = CrashExtracts(spark, folder, fmt="csv")
    for name in S.ALL_TABLES:
        assert csv.table(name).schema == parquet.table(name).schema
        assert as_bag(csv.table(name).collect()) == as_bag(parquet.table(name).collect()), name


@pytest.mark.parametrize("fmt", sinks.FORMATS)
def test_report_rows_round_trip_with_microseconds(spark, scratch, sf0001, fmt):
    reports = CrashExtracts(spark, sf0001).reports
    back = sinks.export_table(spark, reports, tempfile.mkdtemp(dir=scratch, prefix=f"reports-{fmt}-") + "/out", fmt)
    assert as_bag(back.collect()) == as_bag(reports.collect())


def test_parquet_extract_without_a_required_column_fails(spark, sf0001, scratch):
    folder = tempfile.mkdtemp(dir=scratch, prefix="short-")
    CrashExtracts(spark, sf0001).units.drop("veh_make_id").write.parquet(f"{folder}/crash_units.parquet")
    with pytest.raises(MissingColumnsError, match="veh_make_id"):
        CrashExtracts(spark, folder).units


@pytest.mark.parametrize("note, tasks", [("plain", "many"), ("a line\nbreak", "one")])
def test_large_csv_file_is_read_by_many_tasks(spark, scratch, note, tasks):
    path = f"{scratch}/damages_{tasks}"
    rows = spark.range(20_000).coalesce(1).select(F.col("id").alias("crash_id"), F.when(F.col("id") == 7, note).otherwise('FENCE, "LONG"').alias("damaged_property"))
    sinks.write_result(rows, path, "csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        found = read_csv_extract(spark, path, S.DAMAGES)
        assert (found.rdd.getNumPartitions() > 1) == (tasks == "many")
        loaded = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert loaded == sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize("fmt", ["csv", "json"])
@pytest.mark.parametrize("sort_by", [None, ["crash_id"]])
def test_one_text_file_is_written_by_many_tasks(spark, scratch, fmt, sort_by):
    context, path = spark.sparkContext, f"{scratch}/joined-{fmt}-{bool(sort_by)}"
    rows = spark.range(200_000, numPartitions=4).selectExpr("id * 7919 % 200000 AS crash_id", "if(id % 3 = 0, NULL, repeat(uuid(), 3)) AS damaged_property")
    rows = rows.localCheckpoint()
    context.setJobGroup(path, "one file")
    sinks.write_result(rows, path, fmt, sort_by)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup(path) for s in tracker.getJobInfo(j).stageIds}
    # Without sorting no row moves, so the tasks that hold the rows write them; only the header has a job of its own.
    tasks = sorted(tracker.getStageInfo(s).numTasks for s in stages)
    assert tasks == ([1, 4] if fmt == "csv" else [4]) if sort_by is None else tasks[-1] > 1
    assert len(_data_files(path)) == 1 and os.path.exists(f"{path}/_SUCCESS")
    back = sinks.read_result(spark, path, fmt, rows.schema)
    assert as_bag(back.collect()) == as_bag(rows.collect())
    if sort_by:
        first = [line.split(",")[0] for line in open(f"{path}/{_data_files(path)[0]}")][1:] if fmt == "csv" else [r.crash_id for r in back.coalesce(1).collect()]
        assert list(map(int, first)) == list(range(200_000))

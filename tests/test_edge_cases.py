"""Hand-built rows for the traps of each analysis, and the join and ranking operators."""

import random

from crashlens import schema as S
from crashlens.operators import ranking
from crashlens.plans import profiles as P


def table(spark, schema, rows):
    """DataFrame of ``schema`` from dicts; columns not given are NULL."""
    names = schema.names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def units(spark, rows):
    return table(spark, S.UNIT_SCHEMA, rows)


def persons(spark, rows):
    return table(spark, S.PERSON_SCHEMA, rows)


def test_top_k_breaks_ties_by_smaller_key(spark):
    df = spark.createDataFrame([("B", 5), ("A", 5), ("C", 5), ("D", 9)], "k string, n long")
    got = [r.k for r in ranking.top_k(df, ranking.measure_order(["n"], ["k"]), 3).collect()]
    assert got == ["D", "A", "B"]


def test_with_place_numbers_across_partitions(spark):
    rng = random.Random(9)
    data = [(f"k{i:03d}", rng.randint(0, 20)) for i in range(200)]
    df = spark.createDataFrame(data, "k string, n long").repartition(7)
    got = [tuple(r) for r in ranking.with_place(df, ranking.measure_order(["n"], ["k"])).collect()]
    expected = [(k, n, i + 1) for i, (k, n) in enumerate(sorted(data, key=lambda t: (-t[1], t[0])))]
    assert got == expected


def test_normalised_makes_merge_case_and_blanks(spark):
    makes = [" avanto", "AVANTO", "avanto\t", " Avanto", "", "   ", None, "NA"]
    u = units(spark, [{"crash_id": i, "unit_nbr": 1, "veh_make_id": m} for i, m in enumerate(makes)])
    got = sorted(tuple(r) for r in P.normalised_make_counts(u).collect())
    assert got == [("AVANTO", 4), ("NA", 1)]


def test_column_profile_lists_columns_of_empty_tables(spark):
    from crashlens.plans import quality as Q

    empty = table(spark, S.DAMAGE_SCHEMA, [])
    filled = table(spark, S.DAMAGE_SCHEMA, [{"crash_id": 1, "damaged_property": "NA"}, {"crash_id": 1}])
    got = sorted(tuple(r) for r in Q.column_quality_profile({"empty": empty, "filled": filled}).collect())
    assert got == [
        ("empty", "crash_id", 0, 0, 0, 0),
        ("empty", "damaged_property", 0, 0, 0, 0),
        ("filled", "crash_id", 2, 0, 1, 0),
        ("filled", "damaged_property", 2, 1, 1, 1),
    ]


def test_kmeans_with_one_or_no_distinct_point(spark):
    from crashlens.operators import clustering

    same = spark.createDataFrame([(1, 30.0, -97.0), (2, 30.0, -97.0)], "crash_id long, lat double, lon double")
    one = clustering.kmeans_2d(same, "lat", "lon", 1).select("crash_id", "cluster", "centre_x", "centre_y").collect()
    assert sorted(tuple(r) for r in one) == [(1, 0, 30.0, -97.0), (2, 0, 30.0, -97.0)]
    assert clustering.kmeans_2d(same.limit(0), "lat", "lon", 0).collect() == []


def test_every_query_runs_on_empty_extracts(spark, scratch):
    import inspect
    import os
    import tempfile

    import pyarrow.parquet as pq

    from crashlens import jobs

    folder = tempfile.mkdtemp(dir=scratch, prefix="empty-")
    for name in (*S.ALL_TABLES, S.RECORDERS):
        pq.write_table(spark.createDataFrame([], S.SCHEMAS[name]).toArrow(), os.path.join(folder, f"{name}.parquet"))
    runnable = [
        fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    ]
    assert len(runnable) > 70
    for fn in runnable:
        rows = fn(spark, folder).collect()
        if fn.__name__ in ("severe_no_property_crash_count",):
            assert [tuple(r) for r in rows] == [(0,)]
        elif fn.__name__ not in ("orphan_child_rows", "column_quality_profile", "crash_analysis_report"):
            assert rows == [], fn.__name__

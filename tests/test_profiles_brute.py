"""Queries without SQL statements, checked against plain Python over the collected rows."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens import schema as S
from crashlens.plans import models, quality
from crashlens.sources.extracts import CrashExtracts
from tests.helpers import duck


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_column_quality_profile(spark, folder):
    x = CrashExtracts(spark, folder)
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.column_quality_profile(spark, folder).collect()}
    expected = {}
    for name in S.ALL_TABLES:
        df = x.table(name)
        rows = df.collect()
        text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
        for i, column in enumerate(df.columns):
            values = [r[i] for r in rows]
            non_null = [v for v in values if v is not None]
            sentinels = sum(v in S.PROFILE_SENTINELS for v in non_null) if column in text else 0
            expected[(name, column)] = (len(rows), len(values) - len(non_null), len(set(non_null)), sentinels)
    assert got == expected


def test_report_lag_quantiles_within_rank_tolerance(spark, folder):
    x = CrashExtracts(spark, folder)
    firsts = {}
    for r in x.reports.collect():
        if r.report_version == 1 and r.crash_ts is not None:
            firsts[(r.crash_id, r.report_version)] = r
    lags: dict = {}
    for r in firsts.values():
        lags.setdefault(r.crash_sev_id, []).append((r.received_ts - r.crash_ts).total_seconds() / 3600)
    got = {r.crash_sev_id: r for r in jobs.report_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(lags)
    for sev, values in lags.items():
        values.sort()
        n = len(values)
        row = got[sev]
        assert row.reports == n
        tolerance = max(1, 0.01 * n)
        for q, value in ((0.5, row.p50_hours), (0.95, row.p95_hours)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-6]
            assert ranks and min(abs(rank - target) for rank in ranks) <= tolerance


def test_normalised_make_counts(spark, folder):
    x = CrashExtracts(spark, folder)
    expected = Counter()
    for r in x.units.select("veh_make_id").collect():
        if r.veh_make_id is not None and r.veh_make_id.strip():
            expected[r.veh_make_id.strip().upper()] += 1
    got = {r.make: r.units for r in jobs.normalised_make_counts(spark, folder).collect()}
    assert got == dict(expected)


def test_fatality_holdout_rows_equal_sql(spark, sf001, odd):
    known = "CASE WHEN prsn_injry_sev_id NOT IN ('UNKNOWN', 'NA') THEN prsn_injry_sev_id END"
    for folder in (sf001, odd):
        x = CrashExtracts(spark, folder)
        expected = duck(folder).sql(f"SELECT count(*) FROM (SELECT 1 FROM crash_persons GROUP BY crash_id, unit_nbr, prsn_nbr HAVING count(DISTINCT {known}) = 1)")
        assert models.fatality_examples(x.persons, x.units).count() == expected.fetchall()[0][0]


def test_quality_profile_does_not_depend_on_the_time_zone(spark):
    hour = 3_600_000_000
    times = spark.createDataFrame([(1730615400_000_000,), (1730615400_000_000 + hour,)], "m long").select(F.timestamp_micros("m").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        assert quality._profile_one("reports", times).first().distinct_values == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

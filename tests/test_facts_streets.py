"""The vehicle fact table, street queries and factor sets against SQL and brute force."""

from itertools import combinations
from math import prod

import pytest

from crashlens import jobs
from crashlens.plans import facts, streets
from crashlens.sources.extracts import CrashExtracts
from tests.helpers import assert_same, duck

CASES = [
    ("high_injury_streets", streets.HIGH_INJURY_STREETS_SQL),
    ("secondary_crashes", streets.SECONDARY_CRASHES_SQL),
    ("unit_fact_table", facts.UNIT_FACT_TABLE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder_name, name, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), sql)


def test_unit_facts_shuffle_each_table_once(spark, odd):
    """Units and persons meet where they were grouped; only the result is shuffled again, to meet the reports."""
    x = CrashExtracts(spark, odd)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = facts.unit_facts(x.units, x.persons, x.reports)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 4


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_factor_sets_match_counting_every_combination(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    crashes = {}
    columns = ", ".join(facts.FACTOR_COLUMNS)
    for crash, *factors in duck(folder).sql(f"SELECT crash_id, {columns} FROM crash_units WHERE crash_id IS NOT NULL").fetchall():
        crashes.setdefault(crash, set()).update(f for f in factors if f not in (None, "NA", "NONE"))
    counts = {}
    for found in crashes.values():
        for size in range(1, len(found) + 1):
            for chosen in combinations(sorted(found), size):
                counts[chosen] = counts.get(chosen, 0) + 1
    n = len(crashes)
    expected = {s: (c, c / n / prod(counts[f,] / n for f in s)) for s, c in counts.items() if len(s) > 1 and 100 * c >= n}
    rows = {tuple(r.factors): (r.crashes, r.lift) for r in jobs.contributing_factor_sets(spark, folder).collect()}
    assert rows.keys() == expected.keys()
    for chosen, (count, lift) in expected.items():
        assert rows[chosen] == (count, pytest.approx(lift))


def test_secondary_crash_bounds(spark):
    minutes = {1: 0, 2: 0, 3: 120, 4: 241, 5: 242}
    rows = [(i, 1, m * 60, "A - MADE UP", "TRAVIS", "MAIN ST") for i, m in minutes.items()]
    reports = spark.createDataFrame(rows, "crash_id long, report_version int, s long, crash_sev_id string, cnty_nm string, rpt_street_nm string")
    found = streets.secondary_crashes(reports.selectExpr("*", "timestamp_seconds(s) AS crash_ts")).collect()
    assert {(r.crash_id, r.prior_crash_id) for r in found} == {(3, 1), (5, 4)}

"""Surges, public statistics, similar street names and mistyped VINs against SQL and brute force."""

from collections import Counter
from statistics import mean, pstdev

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import statistics as SX
from crashlens.plans import streets
from crashlens.plans.vins import LETTER_VALUES, LETTERS, WEIGHTS, mistyped_vins
from tests.helpers import assert_same, duck

CASES = [
    ("county_crash_surges", SX.COUNTY_CRASH_SURGES_SQL),
    ("public_person_release", SX.PUBLIC_PERSON_RELEASE_SQL),
    ("similar_street_names", streets.SIMILAR_STREET_NAMES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder_name, name, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), sql)


def test_surges_equal_a_plain_loop(spark):
    weekly = {"CALM": [3] * 20, "RISING": [2, 0, 3, 1] * 3 + [9, 12, 15, 11, 14, 3, 0, 0], "RARE": [0] * 19 + [1]}
    rows = [(c, w) for c, counts in weekly.items() for w, n in enumerate(counts) for _ in range(n)]
    crashes = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "crash_id long, cnty_nm string, week long")
    at = F.timestamp_seconds(SX.FIRST_WEEK + F.col("week") * SX.WEEK_SECONDS + F.col("crash_id") % 1000).alias("crash_ts")
    found = SX.county_crash_surges(crashes.select("crash_id", F.lit(1).alias("report_version"), "cnty_nm", at)).collect()
    expected = set()
    for county, counts in weekly.items():
        surge, usual, sd = 0.0, mean(counts), max(1.0, pstdev(counts))
        for week, n in enumerate(counts):
            surge = max(0.0, surge + n - usual - sd / 2)
            if surge > 5 * sd:
                expected.add((county, n, round(surge, 6)))
    assert {(r.cnty_nm, r.crashes, round(r.surge, 6)) for r in found} == expected != set()


def sound(vin):
    values = dict(zip(LETTERS, map(int, LETTER_VALUES))) | {str(d): d for d in range(10)}
    if len(vin) != 17 or any(c not in values for c in vin):
        return False
    return "0123456789X"[sum(values[c] * w for c, w in zip(vin, WEIGHTS)) % 11] == vin[8]


def test_mistyped_vins_equal_trying_every_pair(spark, sf0001):
    listed = {v for (v,) in duck(sf0001).sql("SELECT DISTINCT vin FROM crash_units WHERE vin IS NOT NULL").fetchall()}
    right = sorted(v for v in listed if sound(v))
    assert len(right) > 10
    # Made-up typing errors: another digit, a letter no VIN has, a lost character, two wrong ones.
    for v in right[:100]:
        listed |= {v[:place] + c + v[place + 1 :] for c in "O7é" for place in range(17)} | {v[1:], "ZZ" + v[2:]}
    near = {}
    by_rest = {}
    for v in listed:
        if sound(v):
            for i in range(17):
                by_rest.setdefault((i, v[:i] + v[i + 1 :]), []).append(v)
    for v in listed:
        if not sound(v) and len(v) == 17:
            meant = [m for i in range(17) for m in by_rest.get((i, v[:i] + v[i + 1 :]), [])]
            if meant:
                near[v] = (len(meant), meant[0] if len(meant) == 1 else None)
    rows = mistyped_vins(spark.createDataFrame([(v,) for v in [*listed, *listed, None]], "vin string")).collect()
    assert {r.vin: (r.candidates, r.intended_vin) for r in rows} == near and len(near) > 200


def test_no_pairs_of_a_common_word(spark):
    names = [f"{a}{b}" * 3 + " AVENUE" for a in "BCDFGHJKLM" for b in range(10)] + ["Main Street", "MAIN STREET", "MAIN STREETS", "ab"]
    reports = spark.createDataFrame([(i, "TRAVIS", n) for i, n in enumerate(names)], "crash_id long, cnty_nm string, rpt_street_nm string")
    found = Counter((r.street_a, r.street_b, round(r.similarity, 3)) for r in streets.similar_street_names(reports).collect())
    assert found == {("MAIN STREET", "Main Street", 1.0): 1, ("MAIN STREET", "MAIN STREETS", 0.9): 1, ("MAIN STREETS", "Main Street", 0.9): 1}

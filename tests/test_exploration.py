"""Sketches, samples, VIN groups and location clusters against brute-force checks."""

import math
from collections import Counter

import pytest

from crashlens import schema as S
from crashlens.operators import clustering, graph
from crashlens.plans import exploration as X
from crashlens.sources.extracts import CrashExtracts


@pytest.fixture(scope="module", params=["sf001", "odd"])
def extracts(spark, request):
    return CrashExtracts(spark, request.getfixturevalue(request.param))


def test_approx_distinct_vins_within_bound(extracts):
    units = extracts.units.select("veh_make_id", "vin").collect()
    exact_units = Counter(r.veh_make_id for r in units if r.veh_make_id is not None)
    vins: dict[str, set] = {}
    for r in units:
        if r.veh_make_id is not None and r.vin is not None:
            vins.setdefault(r.veh_make_id, set()).add(r.vin)
    got = {r.veh_make_id: r for r in X.approx_distinct_vins_by_make(extracts.units).collect()}
    assert set(got) == set(exact_units)
    for make, row in got.items():
        exact = len(vins.get(make, ()))
        assert row.units == exact_units[make]
        assert abs(row.approx_vins - exact) <= max(0.05 * exact, 2)


def test_frequent_charges_cover_heavy_values(extracts):
    charges = [r.charge for r in extracts.charges.select("charge").collect() if r.charge is not None]
    n = len(charges)
    exact = Counter(charges)
    got = {r.charge: r.est_rows for r in X.frequent_charge_texts(extracts.charges).collect()}
    for value, count in exact.items():
        if count >= 0.01 * n:
            assert value in got
    for value, est in got.items():
        assert exact[value] >= 0.005 * n
        assert abs(est - exact[value]) <= 0.005 * n


def test_stratified_sample_is_reproducible_sub_bag(extracts):
    units = extracts.units
    first = X.stratified_unit_sample(units).collect()
    second = X.stratified_unit_sample(units).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, second))
    population = Counter(map(tuple, units.collect()))
    sampled = Counter(map(tuple, first))
    assert all(population[row] >= k for row, k in sampled.items())
    style = S.UNIT_COLUMNS.index("veh_body_styl_id")
    sizes = Counter(row[style] for row in population.elements())
    taken = Counter(row[style] for row in sampled.elements())
    for stratum, n in sizes.items():
        assert abs(taken[stratum] - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1


def _valid(vin):
    return vin is not None and len(vin) == 17 and all(c.isdigit() or ("A" <= c <= "Z" and c not in "IOQ") for c in vin)


def test_vin_groups_match_union_find(extracts):
    pairs = {(r.vin, r.crash_id) for r in extracts.units.select("vin", "crash_id").collect() if _valid(r.vin)}
    parent: dict[int, int] = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_vin: dict[str, list] = {}
    for vin, crash in pairs:
        by_vin.setdefault(vin, []).append(crash)
    linked = set()
    for crashes in by_vin.values():
        if len(set(crashes)) > 1:
            for c in crashes:
                linked.add(c)
                ra, rb = find(crashes[0]), find(c)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups: dict[int, list] = {}
    for c in linked:
        groups.setdefault(find(c), []).append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.crash_id: (r.group_id, r.group_size) for r in X.vin_linked_crash_groups(extracts.units).collect()}
    assert got == expected


def test_location_clusters_are_stable_partition(extracts):
    rows = X.crash_location_clusters(extracts.reports).collect()
    latest = {}
    for r in extracts.reports.collect():
        if r.crash_id not in latest or r.report_version > latest[r.crash_id].report_version:
            latest[r.crash_id] = r
    points = {
        c: (r.latitude, r.longitude)
        for c, r in latest.items()
        if r.latitude is not None and r.longitude is not None and not (r.latitude == 0.0 and r.longitude == 0.0)
    }
    assert {r.crash_id for r in rows} == set(points)
    k = min(50, len(set(points.values())))
    centres = {r.cluster: (r.centre_lat, r.centre_lon) for r in rows}
    assert sorted(centres) == list(range(k))
    members: dict[int, list] = {}
    for r in rows:
        members.setdefault(r.cluster, []).append(points[r.crash_id])
    for cluster, pts in members.items():
        mean = (sum(p[0] for p in pts) / len(pts), sum(p[1] for p in pts) / len(pts))
        assert abs(mean[0] - centres[cluster][0]) < 1e-6 and abs(mean[1] - centres[cluster][1]) < 1e-6
    for r in rows:
        p = points[r.crash_id]
        own = (p[0] - centres[r.cluster][0]) ** 2 + (p[1] - centres[r.cluster][1]) ** 2
        best = min((p[0] - c[0]) ** 2 + (p[1] - c[1]) ** 2 for c in centres.values())
        assert own <= best + 1e-9


def test_a_long_chain_of_links_is_one_group(spark):
    edges = spark.range(60).selectExpr("id as src", "id + 1 as dst")
    assert {r.component for r in graph.connected_components(edges).collect()} == {0}


def test_dense_points_settle_within_few_scans(spark):
    points = spark.range(50_000).selectExpr("id", "pmod(xxhash64(id, 1), 1000003) / 1e5 as x", "pmod(xxhash64(id, 2), 1000003) / 1e5 as y")
    rows = clustering.kmeans_2d(points, "x", "y", 50, max_rounds=30).toPandas()
    assert sorted(rows["id"]) == list(range(50_000))
    means = rows.groupby("cluster")[["x", "y", "centre_x", "centre_y"]].mean()
    assert list(means.index) == list(range(50))
    assert abs(means[["x", "y"]].to_numpy() - means[["centre_x", "centre_y"]].to_numpy()).max() < 1e-9
    distances = ((rows[["x", "y"]].to_numpy()[:, None] - means[["centre_x", "centre_y"]].to_numpy()) ** 2).sum(axis=2)
    assert (distances[range(50_000), rows["cluster"]] <= distances.min(axis=1) + 1e-12).all()


def test_centres_that_do_not_settle_are_an_error(spark):
    points = spark.range(400).selectExpr("sin(id * 7.3) as x", "cos(id * 3.1) as y")
    with pytest.raises(RuntimeError, match="still move"):
        clustering.kmeans_2d(points, "x", "y", 9, max_rounds=1)


def test_frequent_charges_among_many_distinct_texts(spark):
    charges = spark.range(60_000).selectExpr("case when id % 50 = 0 then 'common' when id % 400 = 1 then 'rare' else cast(id as string) end as charge")
    found = {r.charge: r.est_rows for r in X.frequent_charge_texts(charges).collect()}
    assert found.keys() == {"common"} and abs(found["common"] - 1200) <= 300

"""Expected severe crashes per street against a plain search for the greatest likelihood."""

from math import exp, lgamma, log

import pytest

from crashlens import jobs
from crashlens.plans.streets import SEVERE, fit_severe_crashes
from tests.helpers import duck

STREETS_SQL = f"""
WITH latest AS (SELECT * FROM crash_reports QUALIFY row_number() OVER (PARTITION BY crash_id ORDER BY report_version DESC) = 1)
SELECT cnty_nm, rpt_street_nm, count(*), count(*) FILTER (crash_sev_id IN {SEVERE})
FROM latest WHERE cnty_nm <> 'NA' AND rpt_street_nm <> 'NA' GROUP BY ALL
"""


def log_likelihood(cells, level, power, spread):
    total = 0.0
    for (n, y), times in cells.items():
        mean = exp(level + power * log(n))
        if spread < 1e-10:
            total += times * (y * log(mean) - mean)
        else:
            r = 1 / spread
            total += times * (lgamma(y + r) - lgamma(r) + y * log(mean * spread) - (y + r) * log(1 + spread * mean))
    return total


def best_by_search(cells, start):
    """Pattern search: tries steps along each axis and halves them when none helps."""
    at, steps = list(start), [0.1, 0.1, 0.05]
    best = log_likelihood(cells, *at)
    while max(steps) > 1e-7:
        better = False
        for i in range(3):
            for sign in (1, -1):
                tried = at[:i] + [max(at[i] + sign * steps[i], 0.0 if i == 2 else -99)] + at[i + 1 :]
                if (value := log_likelihood(cells, *tried)) > best:
                    at, best, better = tried, value, True
        if not better:
            steps = [s / 2 for s in steps]
    return at, best


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_ranking_follows_the_likeliest_model(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    streets = {(c, s): (n, y) for c, s, n, y in duck(folder).sql(STREETS_SQL).fetchall()}
    rows = jobs.street_expected_severe_crashes(spark, folder).orderBy("place").collect()
    assert {(r.cnty_nm, r.rpt_street_nm): (r.crashes, r.severe_crashes) for r in rows} == streets
    assert [r.place for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.expected_severe >= b.expected_severe for a, b in zip(rows, rows[1:]))
    cells = {}
    for cell in streets.values():
        cells[cell] = cells.get(cell, 0) + 1
    (level, power, spread), best = best_by_search(cells, (log(sum(y for _, y in streets.values()) / sum(n for n, _ in streets.values())), 1.0, 0.1))
    for r in rows[:: max(1, len(rows) // 50)]:
        mean = exp(level + power * log(r.crashes))
        assert r.predicted_severe == pytest.approx(mean, rel=1e-3)
        assert r.expected_severe == pytest.approx(mean * (1 + spread * r.severe_crashes) / (1 + spread * mean), rel=1e-3)


@pytest.mark.parametrize(
    "counts",
    [
        [(1, 0), (2, 0), (9, 0)],  # no severe crash at all
        [(4, 1), (4, 3), (4, 0)],  # one size only
        [(1, 0), (3, 1), (10, 3), (20, 6), (40, 13)],  # spread 0
        [(1, 0), (2, 9), (10, 0), (20, 60), (40, 1), (70, 5), (100, 200)],  # wide spread
        [(1, 1)],
    ],
)
def test_fit_of_few_streets(spark, counts):
    model = fit_severe_crashes(spark.createDataFrame(counts, "crashes long, severe_crashes long"))
    if not any(y for _, y in counts):
        assert model.level == float("-inf")
        return
    cells = {c: counts.count(c) for c in counts}
    assert log_likelihood(cells, *model) >= best_by_search(cells, (model.level + 0.2, model.power, model.spread + 0.1))[1] - 1e-6

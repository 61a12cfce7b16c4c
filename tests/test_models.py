"""Held-out quality of the models: never worse than guessing the training base rate."""

import math

import pytest
from pyspark.sql import functions as F

from crashlens.plans import models as M
from crashlens.plans import recorders as RC
from crashlens.sources.extracts import CrashExtracts


@pytest.fixture(scope="module")
def extracts(spark, sf001):
    return CrashExtracts(spark, sf001)


def _log_loss(rows, p_col, rate):
    model = base = 0.0
    for r in rows:
        p = min(max(r[p_col], 1e-15), 1 - 1e-15)
        model -= r.label * math.log(p) + (1 - r.label) * math.log(1 - p)
        base -= r.label * math.log(rate) + (1 - r.label) * math.log(1 - rate)
    return model / len(rows), base / len(rows)


@pytest.mark.parametrize(
    "build,examples,p_col",
    [
        (lambda x: M.fatality_risk_model(x.persons, x.units), lambda x: M.fatality_examples(x.persons, x.units), "p_killed"),
        (lambda x: M.hit_and_run_model(x.units), lambda x: M.hit_and_run_examples(x.units), "p_hit_and_run"),
    ],
    ids=["fatality", "hit_and_run"],
)
def test_probability_models_beat_base_rate(extracts, build, examples, p_col):
    ex = examples(extracts)
    scored = build(extracts)
    key = [c for c in scored.columns if c != p_col]
    rows = scored.join(ex.select(*key, "label"), key).collect()
    assert len(rows) == ex.where(M.is_holdout()).count() == scored.count()
    assert all(0.0 <= r[p_col] <= 1.0 for r in rows)
    rate = ex.where(~M.is_holdout()).agg(F.avg("label")).first()[0]
    model, base = _log_loss(rows, p_col, rate)
    assert model <= base + 0.001


def test_severity_classifier_beats_majority(extracts):
    ex = M.severity_examples(extracts.reports, extracts.units, extracts.persons)
    pred = M.crash_severity_classifier(extracts.reports, extracts.units, extracts.persons)
    rows = pred.join(ex.select("crash_id", "crash_sev_id"), "crash_id").collect()
    assert len(rows) == ex.where(M.is_holdout()).count()
    seen = {r.crash_sev_id for r in ex.where(~M.is_holdout()).select("crash_sev_id").distinct().collect()}
    assert all(r.predicted_sev in seen for r in rows)
    majority = ex.where(~M.is_holdout()).groupBy("crash_sev_id").count().orderBy(F.desc("count")).first()[0]
    accuracy = sum(r.predicted_sev == r.crash_sev_id for r in rows) / len(rows)
    baseline = sum(r.crash_sev_id == majority for r in rows) / len(rows)
    assert accuracy >= baseline


def test_recorder_alerts_beat_shares_per_speed_band(extracts):
    examples = RC.recorder_examples(extracts.recorders, extracts.persons).toPandas()
    alerts = RC.recorder_injury_alerts(extracts.recorders.union(extracts.recorders), extracts.persons).toPandas()
    held = examples[examples.crash_id % 5 == 0]
    scored = held.merge(alerts, on=["crash_id", "unit_nbr"])
    assert len(scored) == len(held) == len(alerts) > 500
    shares = {}
    band = (examples.speed // 10).fillna(-1)
    for (b, label), n in examples[examples.crash_id % 5 != 0].groupby([band, "label"]).size().items():
        shares.setdefault(b, [1, 1])[int(label)] += n
    by_band = [shares.get(b, [1, 1])[1] / sum(shares.get(b, [1, 1])) for b in (scored.speed // 10).fillna(-1)]

    def loss(probabilities):
        return -sum(math.log(p if y else 1 - p) for p, y in zip(probabilities, scored.label)) / len(scored)

    assert loss(scored.p_injured) < loss(by_band)


def test_recorder_examples_and_one_sided_training(spark):
    persons = spark.createDataFrame(
        [
            (5, 1, 1, "KILLED"),
            (5, 1, 1, "UNKNOWN"),
            (5, 1, 2, "NOT INJURED"),  # not the driver
            (5, 2, 1, "KILLED"),  # two severities
            (5, 2, 1, "NOT INJURED"),
            (5, 3, 1, None),
            (6, 1, 1, "NOT INJURED"),
            (10, 1, 1, "NOT INJURED"),  # never read out
        ],
        "crash_id long, unit_nbr int, prsn_nbr int, prsn_injry_sev_id string",
    )
    recorders = spark.createDataFrame(
        [(5, 1, None, None, None), (5, 1, 999, "Y", "N"), (5, 1, 20, "N", "Y"), (5, 2, 1, "Y", "N"), (5, 3, 1, "Y", "N"), (6, 1, None, None, None)],
        "crash_id long, unit_nbr int, speed_change_kmh int, belt_fastened_fl string, rollover_fl string",
    )
    examples = RC.recorder_examples(recorders, persons).orderBy("crash_id").collect()
    assert [tuple(e) for e in examples] == [(5, 1, RC.MAX_SPEED_CHANGE, "N", "Y", 1.0), (6, 1, None, None, None, 0.0)]
    assert [tuple(a) for a in RC.recorder_injury_alerts(recorders, persons).collect()] == [(5, 1, 1 / 3)]
    assert RC.recorder_injury_alerts(recorders.limit(0), persons).collect() == []

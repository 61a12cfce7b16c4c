"""Plan shape: building a query starts no job, and plans avoid cartesian products and Python rows."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.operators import ranking

LAZY = [
    "multi_male_crashes",
    "two_wheeler_units",
    "fatal_no_airbag_makes",
    "licensed_hit_and_run_pairs",
    "non_female_licence_states",
    "casualty_makes_third_to_fifth",
    "top_ethnicity_per_body_style",
    "alcohol_driver_zips",
    "insured_severe_no_property_damage",
    "speeding_makes_top_colours_states",
    "own_driver_fatal_no_airbag_makes",
    "speeding_offence_makes",
    "crash_reports_as_of",
    "county_death_ranking",
    "column_quality_profile",
    "top_charge_per_make",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_building_starts_no_job_and_plan_is_clean(spark, sf001, name):
    sc = spark.sparkContext
    group = f"build-{name}"
    sc.setJobGroup(group, "plan only")
    try:
        df = getattr(jobs, name)(spark, sf001)
        assert sc.statusTracker().getJobIdsForGroup(group) == []
    finally:
        sc.setJobGroup("", "")
    plan = _plan(df)
    assert not any(word in plan for word in FORBIDDEN), plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = jobs.fatal_no_airbag_makes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "vin" not in plan and "veh_transp_dest" not in plan
    assert "PushedFilters" in plan


pairs = st.lists(st.tuples(st.integers(1, 4), st.sampled_from("abc")), min_size=0, max_size=25)


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.tuples(st.sampled_from("abcdefg"), st.integers(0, 3)), min_size=0, max_size=20))
def test_rank_slice_is_top_five_minus_top_two(spark, values):
    df = spark.createDataFrame(values, "k string, n int").groupBy("k").agg(F.sum("n").alias("n"))
    order = ranking.measure_order(["n"], ["k"])
    top5 = [tuple(r) for r in ranking.top_k(df, order, 5).collect()]
    assert [tuple(r) for r in ranking.rank_slice(df, order, 2, 3).collect()] == top5[2:]


@pytest.mark.parametrize("name", ["weekly_county_crash_windows", "hourly_weekday_profile", "county_death_ranking", "alcohol_crashes_by_county", "speed_limit_fatal_share", "pedestrian_deaths_by_city", "vehicle_age_fatality_rate"])
def test_report_queries_do_not_read_narratives(spark, sf001, name):
    assert "narrative" not in _plan(getattr(jobs, name)(spark, sf001))

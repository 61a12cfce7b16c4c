"""Profiles, quality checks, as-worded questions and report queries against their SQL."""

import pytest

from crashlens import jobs
from crashlens.plans import as_asked as W
from crashlens.plans import profiles as P
from crashlens.plans import quality as Q
from crashlens.plans import reports as R
from tests.helpers import assert_same, duck

CASES = [
    ("crash_casualty_summary", P.CRASH_CASUALTY_SUMMARY_SQL, False),
    ("make_casualty_ranking", P.MAKE_CASUALTY_RANKING_SQL, True),
    ("plate_state_unit_ranking", P.PLATE_STATE_UNIT_RANKING_SQL, True),
    ("colour_unit_ranking", P.COLOUR_UNIT_RANKING_SQL, True),
    ("hit_and_run_by_make", P.HIT_AND_RUN_BY_MAKE_SQL, False),
    ("body_style_death_rate", P.BODY_STYLE_DEATH_RATE_SQL, False),
    ("airbag_severity_matrix", P.AIRBAG_SEVERITY_MATRIX_SQL, False),
    ("unlicensed_share_by_state", P.UNLICENSED_SHARE_BY_STATE_SQL, False),
    ("speeding_charges_by_make", P.SPEEDING_CHARGES_BY_MAKE_SQL, False),
    ("hazmat_driver_fatal_crashes", P.HAZMAT_DRIVER_FATAL_CRASHES_SQL, False),
    ("driver_age_band_severity", P.DRIVER_AGE_BAND_SEVERITY_SQL, False),
    ("top_charge_per_make", P.TOP_CHARGE_PER_MAKE_SQL, False),
    ("damage_level_distribution", P.DAMAGE_LEVEL_DISTRIBUTION_SQL, False),
    ("crash_join_fanout", P.CRASH_JOIN_FANOUT_SQL, False),
    ("units_per_crash_histogram", P.UNITS_PER_CRASH_HISTOGRAM_SQL, False),
    ("repeat_vehicle_vins", P.REPEAT_VEHICLE_VINS_SQL, False),
    ("interlock_alcohol_units", P.INTERLOCK_ALCOHOL_UNITS_SQL, False),
    ("severe_insured_crashes_without_damage_entry", P.SEVERE_INSURED_CRASHES_WITHOUT_DAMAGE_ENTRY_SQL, False),
    ("unit_rows_deduplicated", Q.UNIT_ROWS_DEDUPLICATED_SQL, False),
    ("unit_key_conflicts", Q.UNIT_KEY_CONFLICTS_SQL, False),
    ("unit_rows_quarantine", Q.UNIT_ROWS_QUARANTINE_SQL, False),
    ("vehicle_age_fatality_rate", P.VEHICLE_AGE_FATALITY_RATE_SQL, False),
    ("endorsement_mix_by_licence_type", P.ENDORSEMENT_MIX_BY_LICENCE_TYPE_SQL, False),
    ("orphan_child_rows", Q.ORPHAN_CHILD_ROWS_SQL, False),
    ("units_without_driver", Q.UNITS_WITHOUT_DRIVER_SQL, False),
    ("crash_report_coverage", Q.CRASH_REPORT_COVERAGE_SQL, False),
    ("invalid_driver_zips", Q.INVALID_DRIVER_ZIPS_SQL, False),
    ("injury_total_mismatches", Q.INJURY_TOTAL_MISMATCHES_SQL, False),
    ("killed_male_crashes", W.KILLED_MALE_CRASHES_SQL, False),
    ("own_driver_fatal_no_airbag_makes", W.OWN_DRIVER_FATAL_NO_AIRBAG_MAKES_SQL, True),
    ("licensed_hit_and_run_vehicles", W.LICENSED_HIT_AND_RUN_VEHICLES_SQL, False),
    ("female_free_crash_states", W.FEMALE_FREE_CRASH_STATES_SQL, True),
    ("own_driver_top_ethnicity", W.OWN_DRIVER_TOP_ETHNICITY_SQL, False),
    ("alcohol_crash_zips_distinct", W.ALCOHOL_CRASH_ZIPS_DISTINCT_SQL, True),
    ("severe_no_property_crash_count", W.SEVERE_NO_PROPERTY_CRASH_COUNT_SQL, False),
    ("speeding_offence_makes", W.SPEEDING_OFFENCE_MAKES_SQL, True),
    ("crash_report_latest", R.CRASH_REPORT_LATEST_SQL, False),
    ("crash_report_history", R.CRASH_REPORT_HISTORY_SQL, False),
    ("crash_reports_as_of", R.CRASH_REPORTS_AS_OF_SQL, False),
    ("weekly_county_crash_windows", R.WEEKLY_COUNTY_CRASH_WINDOWS_SQL, False),
    ("hourly_weekday_profile", R.HOURLY_WEEKDAY_PROFILE_SQL, False),
    ("severity_amendments", R.SEVERITY_AMENDMENTS_SQL, False),
    ("county_death_ranking", R.COUNTY_DEATH_RANKING_SQL, True),
    ("alcohol_crashes_by_county", R.ALCOHOL_CRASHES_BY_COUNTY_SQL, False),
    ("speed_limit_fatal_share", R.SPEED_LIMIT_FATAL_SHARE_SQL, False),
    ("late_report_summary", R.LATE_REPORT_SUMMARY_SQL, False),
    ("charged_persons_without_record", Q.CHARGED_PERSONS_WITHOUT_RECORD_SQL, False),
    ("repeat_vin_crash_timeline", R.REPEAT_VIN_CRASH_TIMELINE_SQL, False),
    ("crash_statistics_yearbook", R.CRASH_STATISTICS_YEARBOOK_SQL, False),
    ("pedestrian_deaths_by_city", R.PEDESTRIAN_DEATHS_BY_CITY_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder_name, name, sql, ordered):
    folder = request.getfixturevalue(folder_name)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), sql, ordered)

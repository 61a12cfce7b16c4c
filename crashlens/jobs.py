"""Runnable jobs: each takes a session and the folder holding the extracts.

These are the entry points a scheduler or notebook calls. Each one reads the
extracts it needs from ``folder`` and returns the lazy result DataFrame; jobs
that keep state (report folders, streams, exports) place it under the shared
work folder of the session (see ``crashlens.session.work_root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schema as S
from crashlens.plans import analyses as A
from crashlens.plans import as_asked as W
from crashlens.plans import exploration as X
from crashlens.plans import facts as FT
from crashlens.plans import models as M
from crashlens.plans import profiles as P
from crashlens.plans import quality as Q
from crashlens.plans import recorders as RC
from crashlens.plans import report_job
from crashlens.plans import reports as R
from crashlens.plans import statistics as SX
from crashlens.plans import streets as ST
from crashlens.session import job_folder
from crashlens.sources import sinks
from crashlens.sources.extracts import CrashExtracts
from crashlens.streaming import report_streams as RS


def _x(spark: SparkSession, folder: str) -> CrashExtracts:
    return CrashExtracts(spark, folder)


# The ten standard analyses.
def multi_male_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return A.multi_male_crashes(_x(spark, folder).persons)


def two_wheeler_units(spark: SparkSession, folder: str) -> DataFrame:
    return A.two_wheeler_units(_x(spark, folder).units)


def fatal_no_airbag_makes(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return A.fatal_no_airbag_makes(x.persons, x.units)


def licensed_hit_and_run_pairs(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return A.licensed_hit_and_run_pairs(x.units, x.persons)


def non_female_licence_states(spark: SparkSession, folder: str) -> DataFrame:
    return A.non_female_licence_states(_x(spark, folder).persons)


def casualty_makes_third_to_fifth(spark: SparkSession, folder: str) -> DataFrame:
    return A.casualty_makes_third_to_fifth(_x(spark, folder).units)


def top_ethnicity_per_body_style(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return A.top_ethnicity_per_body_style(x.units, x.persons)


def alcohol_driver_zips(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return A.alcohol_driver_zips(x.units, x.persons)


def insured_severe_no_property_damage(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return A.insured_severe_no_property_damage(x.damages, x.units)


def speeding_makes_top_colours_states(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return A.speeding_makes_top_colours_states(x.charges, x.persons, x.units)


# Profiles of units, persons and charges.
def crash_casualty_summary(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return P.crash_casualty_summary(x.units, x.persons)


def make_casualty_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return P.make_casualty_ranking(_x(spark, folder).units)


def plate_state_unit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return P.plate_state_unit_ranking(_x(spark, folder).units)


def colour_unit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return P.colour_unit_ranking(_x(spark, folder).units)


def hit_and_run_by_make(spark: SparkSession, folder: str) -> DataFrame:
    return P.hit_and_run_by_make(_x(spark, folder).units)


def body_style_death_rate(spark: SparkSession, folder: str) -> DataFrame:
    return P.body_style_death_rate(_x(spark, folder).units)


def airbag_severity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return P.airbag_severity_matrix(_x(spark, folder).persons)


def unlicensed_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return P.unlicensed_share_by_state(_x(spark, folder).persons)


def speeding_charges_by_make(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return P.speeding_charges_by_make(x.charges, x.units)


def hazmat_driver_fatal_crashes(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return P.hazmat_driver_fatal_crashes(x.endorsements, x.units)


def driver_age_band_severity(spark: SparkSession, folder: str) -> DataFrame:
    return P.driver_age_band_severity(_x(spark, folder).persons)


def top_charge_per_make(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return P.top_charge_per_make(x.charges, x.units)


def damage_level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return P.damage_level_distribution(_x(spark, folder).units)


def crash_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return P.crash_join_fanout(x.units, x.persons, x.charges)


def units_per_crash_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return P.units_per_crash_histogram(_x(spark, folder).units)


def normalised_make_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.normalised_make_counts(_x(spark, folder).units)


def repeat_vehicle_vins(spark: SparkSession, folder: str) -> DataFrame:
    return P.repeat_vehicle_vins(_x(spark, folder).units)


def interlock_alcohol_units(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return P.interlock_alcohol_units(x.restrictions, x.units)


def severe_insured_crashes_without_damage_entry(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return P.severe_insured_crashes_without_damage_entry(x.units, x.damages)


# Data quality.
def unit_rows_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean unit table and its quarantine; return the clean table as written."""
    path = f"{job_folder(spark, 'unit_rows_deduplicated', folder)}/units"
    Q.write_unit_split(_x(spark, folder).units, path)
    with_status = T.StructType([*S.UNIT_SCHEMA.fields, T.StructField("status", T.StringType())])
    tagged = spark.read.schema(with_status).parquet(path)
    return tagged.where(F.col("status") == "clean").drop("status")


def unit_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unit_key_conflicts(_x(spark, folder).units)


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return Q.column_quality_profile({name: x.table(name) for name in S.ALL_TABLES})


def orphan_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return Q.orphan_child_rows(x.units, x.persons, x.charges, x.damages, x.endorsements, x.restrictions)


def units_without_driver(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return Q.units_without_driver(x.units, x.persons)


def crash_report_coverage(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return Q.crash_report_coverage(x.units, x.reports)


def invalid_driver_zips(spark: SparkSession, folder: str) -> DataFrame:
    return Q.invalid_driver_zips(_x(spark, folder).persons)


def injury_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return Q.injury_total_mismatches(_x(spark, folder).units)


# The questions as worded.
def killed_male_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return W.killed_male_crashes(_x(spark, folder).persons)


def own_driver_fatal_no_airbag_makes(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return W.own_driver_fatal_no_airbag_makes(x.units, x.persons)


def licensed_hit_and_run_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return W.licensed_hit_and_run_vehicles(x.units, x.persons)


def female_free_crash_states(spark: SparkSession, folder: str) -> DataFrame:
    return W.female_free_crash_states(_x(spark, folder).persons)


def own_driver_top_ethnicity(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return W.own_driver_top_ethnicity(x.units, x.persons)


def alcohol_crash_zips_distinct(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return W.alcohol_crash_zips_distinct(x.units, x.persons)


def severe_no_property_crash_count(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return W.severe_no_property_crash_count(x.damages, x.units)


def speeding_offence_makes(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return W.speeding_offence_makes(x.charges, x.persons, x.units)


# Crash report versions.
def crash_report_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the current-crash table and return it as written."""
    path = f"{job_folder(spark, 'crash_report_latest', folder)}/current"
    R.write_latest_reports(_x(spark, folder).reports, path)
    return spark.read.schema(S.REPORT_SCHEMA).parquet(path)


def crash_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the version-history table and return it as written."""
    path = f"{job_folder(spark, 'crash_report_history', folder)}/history"
    R.write_report_history(_x(spark, folder).reports, path)
    return spark.read.parquet(path)


def crash_reports_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return R.reports_as_of(_x(spark, folder).reports)


def weekly_county_crash_windows(spark: SparkSession, folder: str) -> DataFrame:
    return R.weekly_county_crash_windows(_x(spark, folder).reports)


def hourly_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_weekday_profile(_x(spark, folder).reports)


def report_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_lag_quantiles(_x(spark, folder).reports)


def severity_amendments(spark: SparkSession, folder: str) -> DataFrame:
    return R.severity_amendments(_x(spark, folder).reports)


def county_death_ranking(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return R.county_death_ranking(x.units, x.reports)


def alcohol_crashes_by_county(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return R.alcohol_crashes_by_county(x.units, x.reports)


def speed_limit_fatal_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.speed_limit_fatal_share(_x(spark, folder).reports)


def late_report_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.late_report_summary(_x(spark, folder).reports)


def pedestrian_deaths_by_city(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return R.pedestrian_deaths_by_city(x.units, x.reports)


# Exploration: sketches, samples, VIN links, hot spots.
def approx_distinct_vins_by_make(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_distinct_vins_by_make(_x(spark, folder).units)


def frequent_charge_texts(spark: SparkSession, folder: str) -> DataFrame:
    return X.frequent_charge_texts(_x(spark, folder).charges)


def stratified_unit_sample(spark: SparkSession, folder: str) -> DataFrame:
    return X.stratified_unit_sample(_x(spark, folder).units)


def vin_linked_crash_groups(spark: SparkSession, folder: str) -> DataFrame:
    return X.vin_linked_crash_groups(_x(spark, folder).units)


def crash_location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return X.crash_location_clusters(_x(spark, folder).reports)


# Models scored on held-out crashes.
def fatality_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return M.fatality_risk_model(x.persons, x.units)


def hit_and_run_model(spark: SparkSession, folder: str) -> DataFrame:
    return M.hit_and_run_model(_x(spark, folder).units)


def crash_severity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return M.crash_severity_classifier(x.reports, x.units, x.persons)


# Streams over the extract folder; state lives in the session's shared work folder.
def _stream_dirs(spark: SparkSession, job: str, folder: str) -> tuple[str, str]:
    base = job_folder(spark, job, folder)
    return f"{base}/table", f"{base}/checkpoint"


def unit_extract_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "unit_extract_stream_ingest", folder)
    return RS.ingest_unit_extracts(spark, folder, target, checkpoint, f"{S.UNITS}*.parquet")


def report_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "report_stream_dedup", folder)
    return RS.dedup_report_stream(spark, folder, target, checkpoint, f"{S.REPORTS}*.parquet")


def crash_report_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "crash_report_stream_upsert", folder)
    return RS.upsert_report_stream(spark, folder, target, checkpoint, f"{S.REPORTS}*.parquet")


def daily_crash_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "daily_crash_counts_stream", folder)
    return RS.daily_crash_counts(spark, folder, target, checkpoint, f"{S.REPORTS}*.parquet")


def hit_and_run_weekly_stream(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "hit_and_run_weekly_stream", folder)
    units = _x(spark, folder).units
    return RS.weekly_hit_and_run_counts(spark, folder, units, target, checkpoint, f"{S.REPORTS}*.parquet")


def overdue_fatal_followups_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts so far; report files must land in ``folder`` in order of arrival."""
    target, checkpoint = _stream_dirs(spark, "overdue_fatal_followups_stream", folder)
    return RS.overdue_fatal_followups(spark, folder, target, checkpoint, f"{S.REPORTS}*.parquet")


# Writing results.
# Read back, the exported table equals the damage extract as a bag of rows.
SINGLE_FILE_EXPORT_SQL = "SELECT * FROM crash_damages"


def single_file_export(spark: SparkSession, folder: str, fmt: str = "csv") -> DataFrame:
    """The damage extract written as one part file in ``fmt`` and read back."""
    damages = _x(spark, folder).damages
    return sinks.export_table(spark, damages, f"{job_folder(spark, 'single_file_export', folder)}/{fmt}", fmt)


def crash_analysis_report(spark: SparkSession, folder: str, fmt: str = "csv") -> DataFrame:
    """Run the ten analyses, write each to its own folder, return rows written per analysis."""
    x = _x(spark, folder)
    run = report_job.run_report(x, job_folder(spark, "crash_analysis_report", folder), fmt)
    return report_job.report_table(x, run)


def unit_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unit_rows_quarantine(_x(spark, folder).units)


def vehicle_age_fatality_rate(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return P.vehicle_age_fatality_rate(x.units, x.reports)


def endorsement_mix_by_licence_type(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return P.endorsement_mix_by_licence_type(x.endorsements, x.persons)


def charged_persons_without_record(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return Q.charged_persons_without_record(x.charges, x.persons)


def repeat_vin_crash_timeline(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return R.repeat_vin_crash_timeline(x.units, x.reports)


def crash_statistics_yearbook(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return R.crash_statistics_yearbook(x.reports, x.units)


def high_injury_streets(spark: SparkSession, folder: str) -> DataFrame:
    return ST.high_injury_streets(_x(spark, folder).reports)


def secondary_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return ST.secondary_crashes(_x(spark, folder).reports)


def contributing_factor_sets(spark: SparkSession, folder: str) -> DataFrame:
    return FT.contributing_factor_sets(_x(spark, folder).units)


def unit_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the vehicle fact table and the rows it leaves out; returns the table written."""
    x = _x(spark, folder)
    facts, _ = FT.write_unit_facts(x.units, x.persons, x.reports, job_folder(spark, "unit_fact_table", folder))
    return spark.read.parquet(facts)


def street_expected_severe_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return ST.street_expected_severe_crashes(_x(spark, folder).reports)


def similar_street_names(spark: SparkSession, folder: str) -> DataFrame:
    return ST.similar_street_names(_x(spark, folder).reports)


def county_crash_surges(spark: SparkSession, folder: str) -> DataFrame:
    return SX.county_crash_surges(_x(spark, folder).reports)


def public_person_release(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return SX.public_person_release(x.persons, x.reports)


def recorder_injury_alerts(spark: SparkSession, folder: str) -> DataFrame:
    x = _x(spark, folder)
    return RC.recorder_injury_alerts(x.recorders, x.persons)

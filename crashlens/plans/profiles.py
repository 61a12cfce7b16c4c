"""Descriptive profiles of the extracts: per-crash, per-make and per-label counts.

Every profile is a grouped aggregation that Spark computes in two steps
(partial counts per task, then a merge per key), so a label or crash holding
a large share of the rows only ever sends one partial row per task through
the shuffle. Joins between tables happen on the unit key (crash and unit
number), which spreads even the largest crash over many keys, or on
per-crash aggregates with one row per crash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.functions import labels as L
from crashlens.operators import joins, ranking
from crashlens.plans.analyses import make_casualty_totals, severe_insured_units


CRASH_CASUALTY_SUMMARY_SQL = """
SELECT u.crash_id, u.units, u.unit_rows, u.injuries, u.deaths, coalesce(p.persons, 0) AS persons
FROM (SELECT crash_id, count(DISTINCT unit_nbr) AS units, count(*) AS unit_rows,
             CAST(coalesce(sum(tot_injry_cnt), 0) AS BIGINT) AS injuries,
             CAST(coalesce(sum(death_cnt), 0) AS BIGINT) AS deaths
      FROM crash_units GROUP BY crash_id) u
LEFT JOIN (SELECT crash_id, count(*) AS persons
           FROM (SELECT DISTINCT crash_id, unit_nbr, prsn_nbr FROM crash_persons) d
           GROUP BY crash_id) p ON u.crash_id = p.crash_id
"""


def crash_casualty_summary(units: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per crash of the unit extract: vehicles, unit rows, injuries, deaths, persons."""
    per_crash = units.groupBy("crash_id").agg(
        F.count_distinct("unit_nbr").alias("units"),
        F.count("*").alias("unit_rows"),
        F.coalesce(F.sum("tot_injry_cnt"), F.lit(0)).cast("long").alias("injuries"),
        F.coalesce(F.sum("death_cnt"), F.lit(0)).cast("long").alias("deaths"),
    )
    people = persons.select(*S.PERSON_KEY).distinct().groupBy("crash_id").agg(F.count("*").alias("persons"))
    joined = per_crash.join(people, "crash_id", "left")
    return joined.select(
        "crash_id", "units", "unit_rows", "injuries", "deaths", F.coalesce("persons", F.lit(0)).alias("persons")
    )


MAKE_CASUALTY_RANKING_SQL = """
SELECT veh_make_id, total_casualties_count,
       CAST(row_number() OVER (ORDER BY total_casualties_count DESC NULLS LAST, veh_make_id) AS INTEGER) AS place
FROM (SELECT veh_make_id, CAST(sum(CAST(tot_injry_cnt AS BIGINT) + death_cnt) AS BIGINT) AS total_casualties_count
      FROM crash_units WHERE veh_make_id <> 'NA' GROUP BY veh_make_id) t
ORDER BY place
"""


def make_casualty_ranking(units: DataFrame) -> DataFrame:
    """Every make with its injuries-plus-deaths total and its place in the ranking."""
    order = ranking.measure_order(["total_casualties_count"], ["veh_make_id"])
    return ranking.with_place(make_casualty_totals(units), order)


_NON_NUMERIC_STATE_SQL = (
    "(veh_lic_state_id IS NULL OR NOT (regexp_full_match(veh_lic_state_id, '\\s*[+-]?[0-9]+\\s*') "
    "AND try_cast(trim(veh_lic_state_id) AS INTEGER) IS NOT NULL))"
)

PLATE_STATE_UNIT_RANKING_SQL = f"""
SELECT veh_lic_state_id, units,
       CAST(row_number() OVER (ORDER BY units DESC, veh_lic_state_id NULLS LAST) AS INTEGER) AS place
FROM (SELECT veh_lic_state_id, count(*) AS units FROM crash_units
      WHERE {_NON_NUMERIC_STATE_SQL} GROUP BY veh_lic_state_id) t
ORDER BY place LIMIT 25
"""


def plate_state_unit_ranking(units: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` non-numeric plate states with most unit rows, with places."""
    counted = (
        units.where(L.non_numeric_code("veh_lic_state_id"))
        .groupBy("veh_lic_state_id")
        .agg(F.count("*").alias("units"))
    )
    return ranking.top_k_with_place(counted, ranking.measure_order(["units"], ["veh_lic_state_id"]), k)


COLOUR_UNIT_RANKING_SQL = """
SELECT veh_color_id, units,
       CAST(row_number() OVER (ORDER BY units DESC, veh_color_id) AS INTEGER) AS place
FROM (SELECT veh_color_id, count(*) AS units FROM crash_units
      WHERE veh_color_id <> 'NA' GROUP BY veh_color_id) t
ORDER BY place LIMIT 10
"""


def colour_unit_ranking(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` colours (not NULL nor 'NA') with most unit rows, with places."""
    counted = (
        units.where(F.col("veh_color_id") != "NA").groupBy("veh_color_id").agg(F.count("*").alias("units"))
    )
    return ranking.top_k_with_place(counted, ranking.measure_order(["units"], ["veh_color_id"]), k)


HIT_AND_RUN_BY_MAKE_SQL = """
SELECT veh_make_id, count(*) AS units, count(*) FILTER (WHERE veh_hnr_fl = 'Y') AS hit_and_run,
       CAST(count(*) FILTER (WHERE veh_hnr_fl = 'Y') AS DOUBLE) / count(*) AS share
FROM crash_units WHERE veh_make_id IS NOT NULL GROUP BY veh_make_id
"""


def hit_and_run_by_make(units: DataFrame) -> DataFrame:
    """Unit rows, hit-and-run rows and their share per make."""
    fled = (F.col("veh_hnr_fl") == S.HIT_AND_RUN_YES).cast("long")
    counted = (
        units.where(F.col("veh_make_id").isNotNull())
        .groupBy("veh_make_id")
        .agg(F.count("*").alias("units"), F.coalesce(F.sum(fled), F.lit(0)).alias("hit_and_run"))
    )
    return counted.withColumn("share", F.col("hit_and_run").cast("double") / F.col("units"))


BODY_STYLE_DEATH_RATE_SQL = """
SELECT veh_body_styl_id, count(*) AS units, CAST(coalesce(sum(death_cnt), 0) AS BIGINT) AS deaths,
       CAST(1000 * coalesce(sum(death_cnt), 0) AS DOUBLE) / count(*) AS deaths_per_1000
FROM crash_units GROUP BY veh_body_styl_id
"""


def body_style_death_rate(units: DataFrame) -> DataFrame:
    """Deaths per thousand unit rows per body style (NULL a style of its own)."""
    counted = units.groupBy("veh_body_styl_id").agg(
        F.count("*").alias("units"), F.coalesce(F.sum("death_cnt"), F.lit(0)).cast("long").alias("deaths")
    )
    return counted.withColumn("deaths_per_1000", (F.col("deaths") * 1000).cast("double") / F.col("units"))


AIRBAG_SEVERITY_MATRIX_SQL = """
SELECT prsn_airbag_id, prsn_injry_sev_id, count(*) AS persons
FROM crash_persons GROUP BY prsn_airbag_id, prsn_injry_sev_id
"""


def airbag_severity_matrix(persons: DataFrame) -> DataFrame:
    """Person rows per (airbag status, injury severity) pair that occurs."""
    return persons.groupBy("prsn_airbag_id", "prsn_injry_sev_id").agg(F.count("*").alias("persons"))


UNLICENSED_SHARE_BY_STATE_SQL = """
SELECT drvr_lic_state_id, count(*) AS persons, count(*) FILTER (WHERE drvr_lic_type_id = 'UNLICENSED') AS unlicensed,
       CAST(count(*) FILTER (WHERE drvr_lic_type_id = 'UNLICENSED') AS DOUBLE) / count(*) AS share
FROM crash_persons GROUP BY drvr_lic_state_id
"""


def unlicensed_share_by_state(persons: DataFrame) -> DataFrame:
    """Share of person rows recorded as unlicensed, per licence state."""
    unlicensed = (F.col("drvr_lic_type_id") == S.UNLICENSED).cast("long")
    counted = persons.groupBy("drvr_lic_state_id").agg(
        F.count("*").alias("persons"), F.coalesce(F.sum(unlicensed), F.lit(0)).alias("unlicensed")
    )
    return counted.withColumn("share", F.col("unlicensed").cast("double") / F.col("persons"))


SPEEDING_CHARGES_BY_MAKE_SQL = """
SELECT u.veh_make_id, count(*) AS speeding_charges
FROM crash_charges c
JOIN (SELECT DISTINCT crash_id, unit_nbr, veh_make_id FROM crash_units WHERE veh_make_id IS NOT NULL) u
  ON c.crash_id = u.crash_id AND c.unit_nbr = u.unit_nbr
WHERE contains(lower(c.charge), 'speed')
GROUP BY u.veh_make_id
"""


def speeding_charges_by_make(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Speeding-related charge rows per make of the charged unit (once per distinct make)."""
    # Charges are counted per unit first, so many copies of one charge row meet
    # the unit's makes as a single counted row.
    speeding = (
        charges.where(L.contains_ignore_case("charge", "speed"))
        .groupBy(*S.UNIT_KEY)
        .agg(F.count("*").alias("_n"))
    )
    makes = units.where(F.col("veh_make_id").isNotNull()).select(*S.UNIT_KEY, "veh_make_id").distinct()
    joined = speeding.join(makes, list(S.UNIT_KEY))
    return joined.groupBy("veh_make_id").agg(F.sum("_n").alias("speeding_charges"))


HAZMAT_DRIVER_FATAL_CRASHES_SQL = """
SELECT crash_id, count(DISTINCT unit_nbr) AS hazmat_units FROM crash_endorsements
WHERE drvr_lic_endors_id IN ('H - HAZARDOUS MATERIALS', 'X - TANK WITH HAZMAT')
  AND crash_id IN (SELECT crash_id FROM crash_units WHERE death_cnt > 0)
GROUP BY crash_id
"""


def hazmat_driver_fatal_crashes(endorsements: DataFrame, units: DataFrame) -> DataFrame:
    """Fatal crashes with a hazardous-materials endorsed driver, and how many such units."""
    hazmat = endorsements.where(F.col("drvr_lic_endors_id").isin(*S.HAZMAT_ENDORSEMENTS))
    hazmat_units = hazmat.select(*S.UNIT_KEY).distinct()
    fatal = units.where(F.col("death_cnt") > 0).select("crash_id").distinct()
    kept = hazmat_units.join(fatal, "crash_id", "left_semi")
    return kept.groupBy("crash_id").agg(F.count("*").alias("hazmat_units"))


DRIVER_AGE_BAND_SEVERITY_SQL = """
SELECT CAST(CASE WHEN prsn_age BETWEEN 1 AND 119 THEN 10 * (prsn_age // 10) END AS INTEGER) AS age_band,
       prsn_injry_sev_id, count(*) AS persons
FROM crash_persons GROUP BY 1, 2
"""


def driver_age_band_severity(persons: DataFrame) -> DataFrame:
    """Person rows per ten-year age band (ages 1-119, else NULL) and injury severity."""
    age = F.col("prsn_age")
    band = F.when(age.between(1, 119), (F.floor(age / 10) * 10).cast("int"))
    return (
        persons.select(band.alias("age_band"), "prsn_injry_sev_id")
        .groupBy("age_band", "prsn_injry_sev_id")
        .agg(F.count("*").alias("persons"))
    )


TOP_CHARGE_PER_MAKE_SQL = """
WITH pairs AS (
  SELECT u.veh_make_id, c.charge, count(*) AS count
  FROM crash_charges c JOIN crash_units u ON c.crash_id = u.crash_id AND c.unit_nbr = u.unit_nbr
  WHERE c.charge IS NOT NULL AND u.veh_make_id IS NOT NULL
  GROUP BY u.veh_make_id, c.charge)
SELECT veh_make_id, charge, count FROM pairs
WHERE count = (SELECT max(count) FROM pairs b WHERE b.veh_make_id = pairs.veh_make_id)
"""


def top_charge_per_make(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Most frequent charge text per make over (charge, unit row) pairs of a unit, ties kept."""
    texts = charges.where(F.col("charge").isNotNull())
    makes = units.where(F.col("veh_make_id").isNotNull())
    counts = joins.product_counts([(makes, ["veh_make_id"]), (texts, ["charge"])], list(S.UNIT_KEY))
    return ranking.top_per_group(counts, ["veh_make_id"], "count").select("veh_make_id", "charge", "count")


DAMAGE_LEVEL_DISTRIBUTION_SQL = """
SELECT CASE WHEN regexp_matches(veh_dmag_scl_1_id, '^DAMAGED [0-9]+')
            THEN try_cast(regexp_extract(veh_dmag_scl_1_id, '^DAMAGED ([0-9]+)', 1) AS INTEGER) END AS damage_level,
       count(*) AS units
FROM crash_units GROUP BY 1
"""


def damage_level_distribution(units: DataFrame) -> DataFrame:
    """Unit rows per numeric level of the first damage scale (NULL: no level)."""
    return (
        units.select(L.damage_level("veh_dmag_scl_1_id").alias("damage_level"))
        .groupBy("damage_level")
        .agg(F.count("*").alias("units"))
    )


CRASH_JOIN_FANOUT_SQL = """
WITH u AS (SELECT crash_id, count(*) AS n FROM crash_units GROUP BY crash_id),
     p AS (SELECT crash_id, count(*) AS n FROM crash_persons GROUP BY crash_id),
     c AS (SELECT crash_id, count(*) AS n FROM crash_charges GROUP BY crash_id)
SELECT u.crash_id, u.n AS unit_rows, coalesce(p.n, 0) AS person_rows, coalesce(c.n, 0) AS charge_rows,
       u.n * coalesce(p.n, 0) AS pairs, u.n * coalesce(p.n, 0) * coalesce(c.n, 0) AS triples
FROM u LEFT JOIN p ON u.crash_id = p.crash_id LEFT JOIN c ON u.crash_id = c.crash_id
"""


def crash_join_fanout(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Rows per crash in each table and the pairs and triples a crash-only join makes."""

    def per_crash(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("crash_id").agg(F.count("*").alias(name))

    joined = (
        per_crash(units, "unit_rows")
        .join(per_crash(persons, "person_rows"), "crash_id", "left")
        .join(per_crash(charges, "charge_rows"), "crash_id", "left")
    )
    u = F.col("unit_rows")
    p = F.coalesce(F.col("person_rows"), F.lit(0))
    c = F.coalesce(F.col("charge_rows"), F.lit(0))
    return joined.select(
        "crash_id", "unit_rows", p.alias("person_rows"), c.alias("charge_rows"), (u * p).alias("pairs"),
        (u * p * c).alias("triples"),
    )


UNITS_PER_CRASH_HISTOGRAM_SQL = """
SELECT units, count(*) AS crashes
FROM (SELECT crash_id, count(DISTINCT unit_nbr) AS units FROM crash_units GROUP BY crash_id) t
GROUP BY units
"""


def units_per_crash_histogram(units: DataFrame) -> DataFrame:
    """How many crashes have 1, 2, 3, ... distinct unit numbers."""
    per_crash = units.select(*S.UNIT_KEY).distinct().groupBy("crash_id").agg(F.count("*").alias("units"))
    return per_crash.groupBy("units").agg(F.count("*").alias("crashes"))


def normalised_make_counts(units: DataFrame) -> DataFrame:
    """Unit rows per make after trimming outer white space and upper-casing."""
    make = L.normalised_label("veh_make_id")
    kept = units.select(make.alias("make")).where(F.col("make").isNotNull() & (F.col("make") != ""))
    return kept.groupBy("make").agg(F.count("*").alias("units"))


REPEAT_VEHICLE_VINS_SQL = """
SELECT vin, count(DISTINCT crash_id) AS crashes,
       count(DISTINCT CAST(crash_id AS VARCHAR) || '/' || CAST(unit_nbr AS VARCHAR)) AS units
FROM crash_units
WHERE length(vin) = 17 AND regexp_full_match(vin, '[A-HJ-NPR-Z0-9]{17}')
GROUP BY vin HAVING count(DISTINCT crash_id) >= 2
"""


def repeat_vehicle_vins(units: DataFrame) -> DataFrame:
    """Valid VINs seen in two or more crashes, with crash and unit counts."""
    keyed = units.where(L.valid_vin("vin")).select("vin", *S.UNIT_KEY).distinct()
    counted = keyed.groupBy("vin").agg(
        F.count_distinct("crash_id").alias("crashes"), F.count("*").alias("units")
    )
    return counted.where(F.col("crashes") >= 2)


INTERLOCK_ALCOHOL_UNITS_SQL = """
SELECT DISTINCT r.crash_id, r.unit_nbr
FROM crash_restrictions r JOIN crash_units u ON r.crash_id = u.crash_id AND r.unit_nbr = u.unit_nbr
WHERE r.drvr_lic_restric_id = 'P - IGNITION INTERLOCK'
  AND (contains(lower(u.contrib_factr_1_id), 'alcohol') OR contains(lower(u.contrib_factr_2_id), 'alcohol')
       OR contains(lower(u.contrib_factr_p1_id), 'alcohol'))
"""

ALCOHOL_FACTORS = ["contrib_factr_1_id", "contrib_factr_2_id", "contrib_factr_p1_id"]


def interlock_alcohol_units(restrictions: DataFrame, units: DataFrame) -> DataFrame:
    """Units with an alcohol-related factor whose driver must use an ignition interlock."""
    interlock = restrictions.where(F.col("drvr_lic_restric_id") == S.INTERLOCK).select(*S.UNIT_KEY).distinct()
    alcohol = units.where(L.contains_any_ignore_case(ALCOHOL_FACTORS, "alcohol")).select(*S.UNIT_KEY).distinct()
    return interlock.join(alcohol, list(S.UNIT_KEY), "left_semi")


SEVERE_INSURED_CRASHES_WITHOUT_DAMAGE_ENTRY_SQL = """
SELECT crash_id, count(DISTINCT unit_nbr) AS qualifying_units FROM crash_units u
WHERE fin_resp_type_id = 'PROOF OF LIABILITY INSURANCE'
  AND ((veh_dmag_scl_1_id > 'DAMAGED 4' AND veh_dmag_scl_1_id NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (veh_dmag_scl_2_id > 'DAMAGED 4' AND veh_dmag_scl_2_id NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
  AND NOT EXISTS (SELECT 1 FROM crash_damages d WHERE d.crash_id = u.crash_id)
GROUP BY crash_id
"""


def severe_insured_crashes_without_damage_entry(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Crashes with a severe insured unit but no property-damage row at all."""
    severe = severe_insured_units(units).select(*S.UNIT_KEY).distinct()
    orphaned = severe.join(damages.select("crash_id").distinct(), "crash_id", "left_anti")
    return orphaned.groupBy("crash_id").agg(F.count("*").alias("qualifying_units"))


VEHICLE_AGE_FATALITY_RATE_SQL = """
WITH latest AS (
  SELECT crash_id, crash_ts FROM crash_reports r
  WHERE report_version = (SELECT max(report_version) FROM crash_reports m WHERE m.crash_id = r.crash_id)
  QUALIFY row_number() OVER (PARTITION BY crash_id) = 1),
aged AS (
  SELECT u.death_cnt,
         CASE WHEN regexp_full_match(u.veh_mod_year, '[0-9]{4}') AND l.crash_ts IS NOT NULL
                   AND year(DATE '1970-01-01' + CAST(floor(epoch_us(l.crash_ts) / 86400000000) AS INTEGER))
                       - CAST(u.veh_mod_year AS INTEGER) >= 0
              THEN CAST(5 * floor((year(DATE '1970-01-01' + CAST(floor(epoch_us(l.crash_ts) / 86400000000) AS INTEGER))
                                   - CAST(u.veh_mod_year AS INTEGER)) / 5) AS INTEGER) END AS age_band
  FROM crash_units u JOIN latest l ON u.crash_id = l.crash_id)
SELECT age_band, count(*) AS units, CAST(coalesce(sum(death_cnt), 0) AS BIGINT) AS deaths,
       CAST(1000 * coalesce(sum(death_cnt), 0) AS DOUBLE) / count(*) AS deaths_per_1000
FROM aged GROUP BY age_band
"""


def vehicle_age_fatality_rate(units: DataFrame, reports: DataFrame, band_years: int = 5) -> DataFrame:
    """Deaths per thousand unit rows by vehicle age band at the time of the crash.

    Age is the calendar year (UTC) of the crash in its current report minus a
    four-digit model year; units with another model year, an unknown crash
    time or a negative age fall in the NULL band. Units of crashes without a
    report are left out. Units are counted per (crash, model year) before the
    join, so a crash with very many units meets its one report row per year.
    """
    from crashlens.functions import timeparts as TP
    from crashlens.plans.reports import latest_reports

    per_year = units.groupBy("crash_id", "veh_mod_year").agg(
        F.count("*").alias("_units"), F.sum("death_cnt").alias("_deaths")
    )
    crash_year = latest_reports(reports, "crash_ts").select("crash_id", F.year(TP.utc_date("crash_ts")).alias("_year"))
    joined = per_year.join(crash_year, "crash_id")
    model_year = F.when(F.col("veh_mod_year").rlike(r"^[0-9]{4}$"), F.col("veh_mod_year").cast("int"))
    age = F.col("_year") - model_year
    band = F.when(age >= 0, (F.floor(age / band_years) * band_years).cast("int"))
    counted = joined.groupBy(band.alias("age_band")).agg(
        F.sum("_units").alias("units"), F.coalesce(F.sum("_deaths"), F.lit(0)).cast("long").alias("deaths")
    )
    return counted.withColumn("deaths_per_1000", (F.col("deaths") * 1000).cast("double") / F.col("units"))


ENDORSEMENT_MIX_BY_LICENCE_TYPE_SQL = """
SELECT p.drvr_lic_type_id, e.drvr_lic_endors_id, count(*) AS units
FROM (SELECT DISTINCT crash_id, unit_nbr, drvr_lic_endors_id FROM crash_endorsements) e
JOIN (SELECT DISTINCT crash_id, unit_nbr, drvr_lic_type_id FROM crash_persons) p
  ON e.crash_id = p.crash_id AND e.unit_nbr = p.unit_nbr
GROUP BY p.drvr_lic_type_id, e.drvr_lic_endors_id
"""


def endorsement_mix_by_licence_type(endorsements: DataFrame, persons: DataFrame) -> DataFrame:
    """Units per (driver licence type, endorsement), pairing each unit's endorsements with its own driver.

    A unit counts once per distinct endorsement and licence type recorded for
    it; both sides are reduced to distinct unit keys before the join.
    """
    endorsed = endorsements.select(*S.UNIT_KEY, "drvr_lic_endors_id").distinct()
    licences = persons.select(*S.UNIT_KEY, "drvr_lic_type_id").distinct()
    return (
        endorsed.join(licences, list(S.UNIT_KEY))
        .groupBy("drvr_lic_type_id", "drvr_lic_endors_id")
        .agg(F.count("*").alias("units"))
    )

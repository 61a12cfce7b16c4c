"""The crash questions as worded, rather than by the standard analyses' definitions.

Where the standard analyses pair every unit with every person of a crash, these
readings pair a unit with its *own* driver (the person row with the same
crash and unit number) and count distinct vehicles, persons or crashes
instead of row combinations. Joins are therefore on the unit key, which
spreads even the largest crash over many join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.functions import labels as L
from crashlens.operators import ranking
from crashlens.plans.analyses import top_colours

_UNIT_KEY = list(S.UNIT_KEY)

KILLED_MALE_CRASHES_SQL = """
SELECT crash_id, count(*) AS males_killed
FROM (SELECT DISTINCT crash_id, unit_nbr, prsn_nbr FROM crash_persons
      WHERE prsn_gndr_id = 'MALE' AND prsn_injry_sev_id = 'KILLED') d
GROUP BY crash_id HAVING count(*) > 2
"""


def killed_male_crashes(persons: DataFrame, more_than: int = 2) -> DataFrame:
    """Crashes where more than ``more_than`` distinct male persons were killed."""
    killed = persons.where(
        (F.col("prsn_gndr_id") == S.GENDER_MALE) & (F.col("prsn_injry_sev_id") == S.INJURY_KILLED)
    )
    per_crash = killed.select(*S.PERSON_KEY).distinct().groupBy("crash_id").agg(F.count("*").alias("males_killed"))
    return per_crash.where(F.col("males_killed") > more_than)


OWN_DRIVER_FATAL_NO_AIRBAG_MAKES_SQL = """
SELECT veh_make_id, count(*) AS count
FROM (SELECT DISTINCT u.crash_id, u.unit_nbr, u.veh_make_id FROM crash_units u
      WHERE u.veh_make_id IS NOT NULL AND u.veh_make_id <> 'NA'
        AND EXISTS (SELECT 1 FROM crash_persons p WHERE p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
                    AND p.prsn_injry_sev_id = 'KILLED' AND p.prsn_airbag_id = 'NOT DEPLOYED')) d
GROUP BY veh_make_id ORDER BY count DESC, veh_make_id LIMIT 5
"""


def own_driver_fatal_no_airbag_makes(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top makes of units whose own driver died with an undeployed airbag, each unit once."""
    dead = persons.where(
        (F.col("prsn_injry_sev_id") == S.INJURY_KILLED) & (F.col("prsn_airbag_id") == S.AIRBAG_NOT_DEPLOYED)
    ).select(*_UNIT_KEY).distinct()
    makes = units.where(F.col("veh_make_id") != S.MAKE_NOT_AVAILABLE).select(*_UNIT_KEY, "veh_make_id").distinct()
    counted = makes.join(dead, _UNIT_KEY, "left_semi").groupBy("veh_make_id").agg(F.count("*").alias("count"))
    return ranking.top_k(counted, ranking.measure_order(["count"], ["veh_make_id"]), k)


LICENSED_HIT_AND_RUN_VEHICLES_SQL = """
SELECT DISTINCT u.crash_id, u.unit_nbr FROM crash_units u
WHERE u.veh_hnr_fl = 'Y'
  AND EXISTS (SELECT 1 FROM crash_persons p WHERE p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
              AND p.drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
"""


def licensed_hit_and_run_vehicles(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Hit-and-run vehicles whose own driver holds a valid licence, each once."""
    fled = units.where(F.col("veh_hnr_fl") == S.HIT_AND_RUN_YES).select(*_UNIT_KEY).distinct()
    licensed = persons.where(L.valid_licence()).select(*_UNIT_KEY).distinct()
    return fled.join(licensed, _UNIT_KEY, "left_semi")


FEMALE_FREE_CRASH_STATES_SQL = """
SELECT drvr_lic_state_id, count(DISTINCT crash_id) AS crashes FROM crash_persons p
WHERE drvr_lic_state_id IS NOT NULL AND drvr_lic_state_id NOT IN ('NA', 'Unknown', 'Other')
  AND NOT EXISTS (SELECT 1 FROM crash_persons f WHERE f.crash_id = p.crash_id AND f.prsn_gndr_id = 'FEMALE')
GROUP BY drvr_lic_state_id ORDER BY crashes DESC, drvr_lic_state_id
"""


def female_free_crash_states(persons: DataFrame) -> DataFrame:
    """Licence states ranked by distinct crashes in which no person is female."""
    female = persons.where(F.col("prsn_gndr_id") == S.GENDER_FEMALE).select("crash_id").distinct()
    states = (
        persons.where(
            F.col("drvr_lic_state_id").isNotNull() & ~F.col("drvr_lic_state_id").isin(*S.LICENCE_STATE_SENTINELS)
        )
        .select("drvr_lic_state_id", "crash_id")
        .distinct()
    )
    counted = (
        states.join(female, "crash_id", "left_anti")
        .groupBy("drvr_lic_state_id")
        .agg(F.count("*").alias("crashes"))
    )
    return counted.orderBy(*ranking.measure_order(["crashes"], ["drvr_lic_state_id"]))


OWN_DRIVER_TOP_ETHNICITY_SQL = """
WITH pairs AS (
  SELECT u.veh_body_styl_id, p.prsn_ethnicity_id,
         count(DISTINCT CAST(p.crash_id AS VARCHAR) || '/' || CAST(p.unit_nbr AS VARCHAR) || '/' || CAST(p.prsn_nbr AS VARCHAR)) AS n
  FROM crash_units u JOIN crash_persons p ON u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr
  WHERE u.veh_body_styl_id NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.prsn_ethnicity_id NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1, 2)
SELECT veh_body_styl_id, prsn_ethnicity_id FROM pairs
WHERE n = (SELECT max(n) FROM pairs b WHERE b.veh_body_styl_id = pairs.veh_body_styl_id)
"""


def own_driver_top_ethnicity(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Most frequent ethnicity of each body style's own drivers, counting persons once, ties kept."""
    styles = (
        units.where(~F.col("veh_body_styl_id").isin(*S.BODY_STYLE_SENTINELS))
        .select(*_UNIT_KEY, "veh_body_styl_id")
        .distinct()
    )
    drivers = (
        persons.where(~F.col("prsn_ethnicity_id").isin(*S.ETHNICITY_SENTINELS))
        .select(*S.PERSON_KEY, "prsn_ethnicity_id")
        .distinct()
    )
    counted = (
        styles.join(drivers, _UNIT_KEY)
        .groupBy("veh_body_styl_id", "prsn_ethnicity_id")
        .agg(F.count_distinct(*S.PERSON_KEY).alias("n"))
    )
    return ranking.top_per_group(counted, ["veh_body_styl_id"], "n").select("veh_body_styl_id", "prsn_ethnicity_id")


ALCOHOL_CRASH_ZIPS_DISTINCT_SQL = """
SELECT p.drvr_zip, count(DISTINCT p.crash_id) AS crashes
FROM crash_persons p
WHERE p.drvr_zip IS NOT NULL
  AND EXISTS (SELECT 1 FROM crash_units u WHERE u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr
              AND (contains(u.contrib_factr_1_id, 'ALCOHOL') OR contains(u.contrib_factr_2_id, 'ALCOHOL')))
GROUP BY p.drvr_zip ORDER BY crashes DESC, p.drvr_zip LIMIT 5
"""


def alcohol_crash_zips_distinct(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top driver ZIPs by distinct crashes where the driver's own unit lists alcohol."""
    alcohol = (
        units.where(L.contains_any(["contrib_factr_1_id", "contrib_factr_2_id"], S.ALCOHOL))
        .select(*_UNIT_KEY)
        .distinct()
    )
    drivers = persons.where(F.col("drvr_zip").isNotNull()).select(*_UNIT_KEY, "drvr_zip").distinct()
    counted = (
        drivers.join(alcohol, _UNIT_KEY, "left_semi")
        .select("drvr_zip", "crash_id")
        .distinct()
        .groupBy("drvr_zip")
        .agg(F.count("*").alias("crashes"))
    )
    return ranking.top_k(counted, ranking.measure_order(["crashes"], ["drvr_zip"]), k)


SEVERE_NO_PROPERTY_CRASH_COUNT_SQL = """
SELECT count(DISTINCT u.crash_id) AS crashes FROM crash_units u
WHERE u.fin_resp_type_id = 'PROOF OF LIABILITY INSURANCE'
  AND (try_cast(regexp_extract(u.veh_dmag_scl_1_id, '^DAMAGED ([0-9]+)', 1) AS INTEGER) > 4
    OR try_cast(regexp_extract(u.veh_dmag_scl_2_id, '^DAMAGED ([0-9]+)', 1) AS INTEGER) > 4)
  AND EXISTS (SELECT 1 FROM crash_damages d WHERE d.crash_id = u.crash_id AND d.damaged_property = 'NONE')
"""


def severe_no_property_crash_count(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct crashes with a 'NONE' property entry and an insured unit above damage level 4."""
    level_ok = L.any_of(
        [L.damage_level(c) > S.DAMAGE_LEVEL_FLOOR for c in ("veh_dmag_scl_1_id", "veh_dmag_scl_2_id")]
    )
    severe = units.where((F.col("fin_resp_type_id") == S.INSURED) & level_ok).select("crash_id").distinct()
    none = damages.where(F.col("damaged_property") == S.NO_PROPERTY_DAMAGE).select("crash_id").distinct()
    return severe.join(none, "crash_id", "left_semi").agg(F.count("*").alias("crashes"))


SPEEDING_OFFENCE_MAKES_SQL = """
WITH states AS (
  SELECT s.veh_lic_state_id FROM (
    SELECT u.veh_lic_state_id, count(*) AS n
    FROM crash_charges c
    JOIN (SELECT DISTINCT crash_id, unit_nbr, veh_lic_state_id FROM crash_units
          WHERE veh_lic_state_id IS NOT NULL AND NOT regexp_full_match(veh_lic_state_id, '\\s*[+-]?[0-9]+\\s*')) u
      ON c.crash_id = u.crash_id AND c.unit_nbr = u.unit_nbr
    GROUP BY u.veh_lic_state_id) s
  ORDER BY s.n DESC, s.veh_lic_state_id LIMIT 25),
colours AS (
  SELECT veh_color_id FROM crash_units WHERE veh_color_id <> 'NA'
  GROUP BY veh_color_id ORDER BY count(*) DESC, veh_color_id LIMIT 10),
qualifying AS (
  SELECT DISTINCT u.crash_id, u.unit_nbr, u.veh_make_id FROM crash_units u
  WHERE u.veh_color_id IN (SELECT veh_color_id FROM colours)
    AND u.veh_lic_state_id IN (SELECT veh_lic_state_id FROM states)
    AND u.veh_make_id IS NOT NULL AND u.veh_make_id <> 'NA'
    AND EXISTS (SELECT 1 FROM crash_charges c WHERE c.crash_id = u.crash_id AND c.unit_nbr = u.unit_nbr
                AND contains(lower(c.charge), 'speed'))
    AND EXISTS (SELECT 1 FROM crash_persons p WHERE p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
                AND p.drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')))
SELECT veh_make_id, count(*) AS count FROM qualifying
GROUP BY veh_make_id ORDER BY count DESC, veh_make_id LIMIT 5
"""


def offence_states(charges: DataFrame, units: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` plate states (not NULL, not whole numbers) with most charges on their units."""
    states = (
        units.where(F.col("veh_lic_state_id").isNotNull() & ~L.is_whole_number_text("veh_lic_state_id"))
        .select(*_UNIT_KEY, "veh_lic_state_id")
        .distinct()
    )
    per_unit = charges.groupBy(*_UNIT_KEY).agg(F.count("*").alias("_n"))
    counted = per_unit.join(states, _UNIT_KEY).groupBy("veh_lic_state_id").agg(F.sum("_n").alias("charges"))
    return ranking.top_k(counted, ranking.measure_order(["charges"], ["veh_lic_state_id"]), k)


def speeding_offence_makes(charges: DataFrame, persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top makes of speeding-charged units with licensed own drivers, top colours and offence states."""
    colours = F.broadcast(top_colours(units).select("veh_color_id"))
    states = F.broadcast(offence_states(charges, units).select("veh_lic_state_id"))
    speeding = charges.where(L.contains_ignore_case("charge", "speed")).select(*_UNIT_KEY).distinct()
    licensed = persons.where(L.valid_licence()).select(*_UNIT_KEY).distinct()
    eligible = (
        units.where(F.col("veh_make_id") != S.MAKE_NOT_AVAILABLE)
        .join(colours, "veh_color_id", "left_semi")
        .join(states, "veh_lic_state_id", "left_semi")
        .select(*_UNIT_KEY, "veh_make_id")
        .distinct()
    )
    qualifying = eligible.join(speeding, _UNIT_KEY, "left_semi").join(licensed, _UNIT_KEY, "left_semi")
    counted = qualifying.groupBy("veh_make_id").agg(F.count("*").alias("count"))
    return ranking.top_k(counted, ranking.measure_order(["count"], ["veh_make_id"]), k)

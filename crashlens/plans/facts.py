"""The vehicle fact table for dashboards, and contributing factors that occur together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.plans.reports import _LATEST_CTE, latest_reports
from crashlens.session import ensure_checkpoint_dir

UNKNOWN_LABELS = ("", "NA", "UNKNOWN", "NOT REPORTED", "INVALID VALUE")
FACTOR_COLUMNS = ("contrib_factr_1_id", "contrib_factr_2_id", "contrib_factr_p1_id")
NO_FACTOR = ("NA", "NONE")
SMALLEST_PERCENT = 1
MOST_KEYS_SENT = 500_000  # keys of conflicting units that every executor gets whole


def tidy(label: str) -> Column:
    """Upper-case label without outer blanks, tabs and line breaks; NULL if it says nothing."""
    text = F.upper(F.btrim(F.col(label), F.lit(" \t\r\n")))
    return F.when(~text.isin(*UNKNOWN_LABELS), text)


def _tidy_sql(column: str) -> str:
    text = f"upper(trim({column}, ' ' || chr(9) || chr(10) || chr(13)))"
    return f"CASE WHEN {text} NOT IN ('', 'NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE') THEN {text} END"


UNIT_FACT_TABLE_SQL = f"""
WITH {_LATEST_CTE},
u AS (SELECT DISTINCT crash_id, unit_nbr, {_tidy_sql("veh_make_id")} AS make, {_tidy_sql("veh_body_styl_id")} AS body_style,
             tot_injry_cnt, death_cnt FROM crash_units),
facts AS (SELECT * FROM u QUALIFY count(*) OVER (PARTITION BY crash_id, unit_nbr) = 1),
p AS (SELECT crash_id, unit_nbr, {_tidy_sql("prsn_gndr_id")} AS g, {_tidy_sql("drvr_lic_state_id")} AS s, prsn_age AS a
      FROM crash_persons QUALIFY rank() OVER (PARTITION BY crash_id, unit_nbr ORDER BY prsn_nbr NULLS LAST) = 1),
d AS (SELECT crash_id, unit_nbr,
             CASE WHEN count(DISTINCT g) = 1 AND count(g) = count(*) THEN min(g) END AS driver_gender,
             CASE WHEN count(DISTINCT s) = 1 AND count(s) = count(*) THEN min(s) END AS driver_licence_state,
             CASE WHEN count(DISTINCT a) = 1 AND count(a) = count(*) THEN min(a) END AS driver_age
      FROM p GROUP BY ALL)
SELECT f.*, crash_ts, {_tidy_sql("cnty_nm")} AS county, {_tidy_sql("crash_sev_id")} AS severity,
       driver_gender, driver_licence_state, driver_age
FROM facts f LEFT JOIN latest l ON f.crash_id = l.crash_id
LEFT JOIN d ON f.crash_id = d.crash_id AND f.unit_nbr = d.unit_nbr
"""


def _unit_states(units: DataFrame) -> DataFrame:
    """One row per unit key with its measures and whether all its rows agree on them, NULL counting as a value."""
    measures = {"make": tidy("veh_make_id"), "body_style": tidy("veh_body_styl_id"), "tot_injry_cnt": F.col("tot_injry_cnt"), "death_cnt": F.col("death_cnt")}
    state = F.struct(*(c.alias(n) for n, c in measures.items()))
    return units.groupBy(*S.UNIT_KEY).agg(F.min(state).alias("state"), (F.min(state) == F.max(state)).alias("agrees"))


def _first_person(value: Column) -> Column:
    """``value`` of a group's lowest person number, NULL where the rows of that number disagree."""
    number = F.col("prsn_nbr")
    low = F.min(F.struct(number.isNull(), number, value.alias("value")))["value"]
    # The complement turns the order of the numbers round, so this is the same person's highest value.
    high = F.max(F.struct(number.isNotNull(), F.bitwise_not(number), value.alias("value")))["value"]
    return F.when(low == high, low)


def unit_facts(units: DataFrame, persons: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per unit whose rows agree, with its crash's current report and its driver.

    The driver is the unit's person with the lowest number. Where that
    person's rows disagree on a value, it is NULL.
    """
    facts = _unit_states(units).where("agrees").select(*S.UNIT_KEY, "state.*")
    crashes = latest_reports(reports, "crash_ts", "cnty_nm", "crash_sev_id").select(
        "crash_id", "crash_ts", tidy("cnty_nm").alias("county"), tidy("crash_sev_id").alias("severity")
    )
    values = {"driver_gender": tidy("prsn_gndr_id"), "driver_licence_state": tidy("drvr_lic_state_id"), "driver_age": F.col("prsn_age")}
    drivers = persons.groupBy(*S.UNIT_KEY).agg(*(_first_person(v).alias(n) for n, v in values.items()))
    # Both sides of the first join are grouped by unit already, so only its result is shuffled for the second.
    return facts.join(drivers, list(S.UNIT_KEY), "left").join(crashes, "crash_id", "left").select(
        *facts.columns, "crash_ts", "county", "severity", *values
    )


def conflicting_unit_rows(units: DataFrame, searched: DataFrame | None = None) -> DataFrame:
    """All rows of the units that ``unit_facts`` leaves out.

    ``searched`` are the rows of the crashes in which to look for such units, by default all.
    Their keys are found first and kept in the checkpoint folder. While they are few, the
    rows, which have many columns, are picked where they are read instead of shuffled.
    """
    ensure_checkpoint_dir(units.sparkSession)
    states = _unit_states(units if searched is None else searched)
    keys = states.where("not agrees").select(*(F.col(k).alias(f"_{k}") for k in S.UNIT_KEY)).checkpoint()
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in S.UNIT_KEY]
    return units.join(F.broadcast(keys) if keys.count() <= MOST_KEYS_SENT else keys, same, "left_semi")


def write_unit_facts(units: DataFrame, persons: DataFrame, reports: DataFrame, path: str) -> tuple[str, str]:
    """Replace the fact table and the table of conflicting unit rows below ``path``; returns both folders."""
    facts, conflicts = f"{path}/facts", f"{path}/conflicts"
    unit_facts(units, persons, reports).write.mode("overwrite").parquet(facts)
    conflicting_unit_rows(units).write.mode("overwrite").parquet(conflicts)
    return facts, conflicts


def contributing_factor_sets(units: DataFrame, percent: int = SMALLEST_PERCENT) -> DataFrame:
    """Sets of factors found together in at least ``percent`` of all crashes, with their lift.

    Lift compares a set's share of the crashes with the share expected if its
    factors were independent.
    """
    named = units.select("crash_id", F.explode(F.array(*FACTOR_COLUMNS)).alias("factor")).withColumn("factor", F.when(~F.col("factor").isin(*NO_FACTOR), F.col("factor")))
    crashes = named.where("crash_id is not null").groupBy("crash_id").agg(F.collect_set("factor").alias("items"))
    total = crashes.count()
    # The bound given to the search is a little low, since it is a fraction; the exact one follows.
    frequent = FPGrowth(itemsCol="items", minSupport=percent / 100 * (1 - 1e-9)).fit(crashes).freqItemsets.where(F.col("freq") * 100 >= percent * total)
    frequent = frequent.select(F.array_sort("items").alias("factors"), F.col("freq").alias("crashes"))
    single = frequent.where(F.size("factors") == 1).select(F.col("factors")[0].alias("factor"), (F.col("crashes") / total).alias("share"))
    members = frequent.where(F.size("factors") > 1).select("*", F.explode("factors").alias("factor"))
    expected = members.join(single, "factor").groupBy("factors", "crashes").agg(F.product("share").alias("expected"))
    return expected.select("factors", "crashes", (F.col("crashes") / total / F.col("expected")).alias("lift"))

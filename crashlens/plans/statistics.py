"""Statistics for publication and early warning: person counts in which nobody stands out, and surges of crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.plans.reports import _LATEST_CTE, latest_reports
from crashlens.session import ensure_checkpoint_dir

WEEK_SECONDS = 7 * 24 * 3600
FIRST_WEEK = 1_704_067_200  # 2024-01-01 00:00 UTC
SURGE_LIMIT = 5
TRAITS = ["cnty_nm", "age_band", "prsn_gndr_id", "prsn_ethnicity_id"]
#: Traits given up from one level to the next, the most telling first.
GIVEN_UP = ["cnty_nm", "prsn_ethnicity_id", "age_band"]

COUNTY_CRASH_SURGES_SQL = f"""
WITH {_LATEST_CTE},
c AS (SELECT cnty_nm, CAST(floor((epoch_us(crash_ts) / 1000000.0 - {FIRST_WEEK}) / {WEEK_SECONDS}) AS BIGINT) AS week
      FROM latest WHERE crash_ts IS NOT NULL AND cnty_nm <> 'NA'),
calendar AS (SELECT unnest(generate_series(min(week), max(week))) AS week FROM c),
weekly AS (SELECT n.cnty_nm, w.week, count(c.week) AS crashes
           FROM (SELECT DISTINCT cnty_nm FROM c) n CROSS JOIN calendar w LEFT JOIN c ON c.cnty_nm = n.cnty_nm AND c.week = w.week GROUP BY ALL),
usual AS (SELECT *, avg(crashes) OVER n AS mean_crashes, greatest(stddev_pop(crashes) OVER n, 1) AS sd FROM weekly WINDOW n AS (PARTITION BY cnty_nm)),
summed AS (SELECT *, sum(crashes - mean_crashes - sd / 2) OVER (PARTITION BY cnty_nm ORDER BY week) AS total FROM usual),
surges AS (SELECT *, total - least(0, min(total) OVER (PARTITION BY cnty_nm ORDER BY week)) AS surge FROM summed)
SELECT cnty_nm, to_timestamp({FIRST_WEEK} + week * {WEEK_SECONDS}) AS window_start, crashes, mean_crashes, surge FROM surges WHERE surge > {SURGE_LIMIT} * sd
"""


def county_crash_surges(reports: DataFrame, limit: float = SURGE_LIMIT) -> DataFrame:
    """Weeks in which a county's crashes have risen more than ``limit`` deviations above their usual level.

    The rise is a running sum (CUSUM) of what each week has above the mean and half a
    deviation, and starts again whenever it would fall below 0. That is the
    plain running sum less its lowest value so far, so two window functions give it. A
    window holds one county's weeks, whatever the number of crashes.
    """
    week = F.floor((F.unix_micros("crash_ts") / 1_000_000 - FIRST_WEEK) / WEEK_SECONDS).cast("long")
    known = latest_reports(reports, "crash_ts", "cnty_nm").where("crash_ts IS NOT NULL AND cnty_nm <> 'NA'")
    ensure_checkpoint_dir(reports.sparkSession)
    counted = known.groupBy("cnty_nm", week.alias("week")).agg(F.count("*").alias("crashes")).checkpoint()
    first, last = counted.agg(F.min("week"), F.max("week")).first()
    # A table without crashes has no weeks, and no counties to give any to.
    calendar = F.explode(F.sequence(F.lit(first or 0), F.lit(last or 0))).alias("week")
    weekly = counted.select("cnty_nm").distinct().select("cnty_nm", calendar).join(counted, ["cnty_nm", "week"], "left").na.fill(0, ["crashes"])
    county = Window.partitionBy("cnty_nm")
    so_far = county.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    usual = weekly.withColumn("mean_crashes", F.avg("crashes").over(county)).withColumn("sd", F.greatest(F.stddev_pop("crashes").over(county), F.lit(1.0)))
    summed = usual.withColumn("total", F.sum(F.col("crashes") - F.col("mean_crashes") - F.col("sd") / 2).over(so_far))
    surges = summed.withColumn("surge", F.col("total") - F.least(F.lit(0.0), F.min("total").over(so_far)))
    start = F.timestamp_seconds(FIRST_WEEK + F.col("week") * WEEK_SECONDS).alias("window_start")
    return surges.where(F.col("surge") > limit * F.col("sd")).select("cnty_nm", start, "crashes", "mean_crashes", "surge")


def _release_sql(level: int, kept: str) -> str:
    return f"l{level} AS (SELECT *, sum(persons) OVER (PARTITION BY {kept}) AS alike FROM {'cells' if level == 1 else f'(SELECT * EXCLUDE alike FROM l{level - 1} WHERE alike < 10)'})"


PUBLIC_PERSON_RELEASE_SQL = f"""
WITH {_LATEST_CTE},
p AS (SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, prsn_injry_sev_id, prsn_gndr_id, prsn_ethnicity_id,
             CASE WHEN prsn_age BETWEEN 1 AND 119 THEN prsn_age // 10 * 10 END AS age_band FROM crash_persons),
cells AS (SELECT cnty_nm, age_band, prsn_gndr_id, prsn_ethnicity_id, prsn_injry_sev_id, count(*) AS persons
          FROM p LEFT JOIN latest l ON p.crash_id = l.crash_id GROUP BY ALL),
{_release_sql(1, "cnty_nm, age_band, prsn_gndr_id, prsn_ethnicity_id")},
{_release_sql(2, "age_band, prsn_gndr_id, prsn_ethnicity_id")},
{_release_sql(3, "age_band, prsn_gndr_id")},
{_release_sql(4, "prsn_gndr_id")},
released AS (
  SELECT 1 AS level, cnty_nm, age_band, prsn_gndr_id, prsn_ethnicity_id, prsn_injry_sev_id, persons FROM l1 WHERE alike >= 10
  UNION ALL SELECT 2, NULL, age_band, prsn_gndr_id, prsn_ethnicity_id, prsn_injry_sev_id, persons FROM l2 WHERE alike >= 10
  UNION ALL SELECT 3, NULL, age_band, prsn_gndr_id, NULL, prsn_injry_sev_id, persons FROM l3 WHERE alike >= 10
  UNION ALL SELECT 4, NULL, NULL, prsn_gndr_id, NULL, prsn_injry_sev_id, persons FROM l4 WHERE alike >= 10)
SELECT level, cnty_nm, age_band, prsn_gndr_id, prsn_ethnicity_id, prsn_injry_sev_id, CAST(sum(persons) AS BIGINT) AS persons FROM released GROUP BY ALL
"""


def public_person_release(persons: DataFrame, reports: DataFrame, fewest: int = 10) -> DataFrame:
    """Person counts by traits and injury, where at least ``fewest`` persons share the traits of every row.

    Level 1 has all traits. Persons who would stand out there go on to the next
    level, which gives up one more trait, and those left after the last one are
    withheld. Persons are counted by all traits once; the levels only work on these counts.
    """
    age_band = F.when(F.col("prsn_age").between(1, 119), F.col("prsn_age") - F.col("prsn_age") % 10).cast("int").alias("age_band")
    people = persons.select("crash_id", "unit_nbr", "prsn_nbr", "prsn_injry_sev_id", age_band, "prsn_gndr_id", "prsn_ethnicity_id").distinct()
    ensure_checkpoint_dir(persons.sparkSession)
    counted = people.join(latest_reports(reports, "cnty_nm"), "crash_id", "left").groupBy(*TRAITS, "prsn_injry_sev_id").agg(F.count("*").alias("persons"))
    left, released, columns = counted.checkpoint(), None, [*TRAITS, "prsn_injry_sev_id"]
    for level in range(len(GIVEN_UP) + 1):
        kept = [t for t in TRAITS if t not in GIVEN_UP[:level]]
        alike = left.join(left.groupBy(*(F.col(t).alias(f"_{t}") for t in kept)).agg(F.sum("persons").alias("alike")), [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in kept])
        alike = alike.select(*columns, "persons", "alike")
        cells = alike.where(F.col("alike") >= fewest).groupBy(*kept, "prsn_injry_sev_id").agg(F.sum("persons").alias("persons"))
        given_up = {t: F.lit(None).cast(left.schema[t].dataType) for t in TRAITS if t not in kept}
        rows = cells.withColumns({**given_up, "level": F.lit(level + 1)}).select("level", *columns, "persons")
        released = rows if released is None else released.unionByName(rows)
        left = alike.where(F.col("alike") < fewest).select(*columns, "persons")
    return released

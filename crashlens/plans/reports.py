"""Crash report versions: current headers, history, time travel and time profiles.

A crash report arrives in versions (1, then amendments). Re-delivered rows
are exact copies of a version. The *current* report of a crash is its highest
version. It is computed with one grouped aggregation: the maximum of a struct
led by the version number, which Spark merges partially in every task, so the
shuffle carries at most one row per crash per task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.functions import timeparts as TP
from crashlens.operators import ranking
from crashlens.plans.profiles import ALCOHOL_FACTORS
from crashlens.functions import labels as L

_REPORT_REST = [c for c in S.REPORT_COLUMNS if c not in ("crash_id", "report_version")]

_LATEST_CTE = """
latest AS (
  SELECT * FROM crash_reports r
  WHERE report_version = (SELECT max(report_version) FROM crash_reports m WHERE m.crash_id = r.crash_id)
  QUALIFY row_number() OVER (PARTITION BY crash_id) = 1)
"""

CRASH_REPORT_LATEST_SQL = f"WITH {_LATEST_CTE} SELECT * FROM latest"


def latest_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """One row per crash: its highest report version, with ``columns`` or else all columns.

    Rows of one version are copies, so it makes no difference which is taken.
    Naming the columns keeps the others, long narratives above all, out of the shuffle.
    """
    rest = columns or _REPORT_REST
    best = reports.groupBy("crash_id").agg(F.max(F.struct("report_version", *rest)).alias("_r"))
    return best.select("crash_id", *[F.col(f"_r.{c}").alias(c) for c in ("report_version", *rest)])


def write_latest_reports(reports: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the current-crash table at ``path``."""
    latest_reports(reports).write.mode("overwrite").format(fmt).save(path)


CRASH_REPORTS_AS_OF_SQL = """
WITH seen AS (SELECT * FROM crash_reports WHERE received_ts <= TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT * FROM seen r
WHERE report_version = (SELECT max(report_version) FROM seen m WHERE m.crash_id = r.crash_id)
QUALIFY row_number() OVER (PARTITION BY crash_id) = 1
"""

DEFAULT_AS_OF = datetime.fromisoformat("2024-07-01T00:00:00+00:00")


def reports_as_of(reports: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Crash headers as known at ``as_of``: the highest version received by then."""
    seen = reports.where(F.col("received_ts") <= F.lit(as_of))
    return latest_reports(seen)


CRASH_REPORT_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT crash_id, report_version, received_ts, crash_ts, crash_sev_id FROM crash_reports)
SELECT crash_id, report_version, received_ts AS valid_from,
       lead(received_ts) OVER (PARTITION BY crash_id ORDER BY report_version) AS valid_to,
       lead(report_version) OVER (PARTITION BY crash_id ORDER BY report_version) IS NULL AS is_current,
       crash_ts, crash_sev_id
FROM v
"""


def report_history(reports: DataFrame) -> DataFrame:
    """Each version with its validity interval by arrival time and whether it is current.

    The window is partitioned by crash; a crash has a handful of versions, so
    no window partition grows with the data.
    """
    versions = reports.select("crash_id", "report_version", "received_ts", "crash_ts", "crash_sev_id").dropDuplicates(
        ["crash_id", "report_version"]
    )
    w = Window.partitionBy("crash_id").orderBy("report_version")
    return versions.select(
        "crash_id",
        "report_version",
        F.col("received_ts").alias("valid_from"),
        F.lead("received_ts").over(w).alias("valid_to"),
        F.lead("report_version").over(w).isNull().alias("is_current"),
        "crash_ts",
        "crash_sev_id",
    )


def write_report_history(reports: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Rewrite the history table; a rerun over the same reports gives the same rows."""
    report_history(reports).write.mode("overwrite").format(fmt).save(path)


WEEKLY_COUNTY_CRASH_WINDOWS_SQL = f"""
WITH {_LATEST_CTE}
SELECT CAST(TIMESTAMPTZ '2024-01-01 00:00:00+00'
            + to_days(CAST(7 * floor(date_diff('second', TIMESTAMPTZ '2024-01-01 00:00:00+00', crash_ts) / 604800.0) AS INTEGER))
            AS TIMESTAMPTZ) AS window_start,
       cnty_nm, count(DISTINCT crash_id) AS crashes
FROM latest WHERE crash_ts IS NOT NULL GROUP BY 1, 2
"""


def weekly_county_crash_windows(reports: DataFrame) -> DataFrame:
    """Crashes per county in 7-day windows of crash time, by each crash's current report."""
    current = latest_reports(reports, "crash_ts", "cnty_nm").where(F.col("crash_ts").isNotNull())
    return (
        current.select(TP.window_start("crash_ts").alias("window_start"), "cnty_nm", "crash_id")
        .groupBy("window_start", "cnty_nm")
        .agg(F.count("*").alias("crashes"))
    )


HOURLY_WEEKDAY_PROFILE_SQL = f"""
WITH {_LATEST_CTE}
SELECT CAST((floor(epoch_us(crash_ts) / 86400000000) + 3) % 7 + 1 AS INTEGER) AS day_of_week,
       CAST(floor(epoch_us(crash_ts) / 3600000000) % 24 AS INTEGER) AS hour,
       count(DISTINCT crash_id) AS crashes
FROM latest WHERE crash_ts IS NOT NULL GROUP BY 1, 2
"""


def hourly_weekday_profile(reports: DataFrame) -> DataFrame:
    """Crashes per (ISO weekday, UTC hour) of the current report's crash time."""
    current = latest_reports(reports, "crash_ts").where(F.col("crash_ts").isNotNull())
    return (
        current.select(
            TP.utc_iso_weekday("crash_ts").alias("day_of_week"), TP.utc_hour("crash_ts").alias("hour"), "crash_id"
        )
        .groupBy("day_of_week", "hour")
        .agg(F.count("*").alias("crashes"))
    )


def report_lag_quantiles(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of first-report delay (hours) per severity.

    ``percentile_approx`` keeps a bounded summary per group and merges them,
    so its rank error is at most ``n / accuracy`` with no group gathered in one task.
    """
    first = (
        reports.where((F.col("report_version") == 1) & F.col("crash_ts").isNotNull())
        .dropDuplicates(["crash_id", "report_version"])
        .select("crash_sev_id", TP.hours_between("received_ts", "crash_ts").alias("lag"))
    )
    return first.groupBy("crash_sev_id").agg(
        F.count("*").alias("reports"),
        F.percentile_approx("lag", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("lag", 0.95, accuracy).alias("p95_hours"),
    )


SEVERITY_AMENDMENTS_SQL = """
WITH v AS (SELECT DISTINCT crash_id, report_version, crash_sev_id FROM crash_reports),
     agg AS (SELECT crash_id, max(report_version) AS top, count(*) AS versions,
                    bool_or(report_version = 1) AS has_first FROM v GROUP BY crash_id)
SELECT a.crash_id, f.crash_sev_id AS first_sev, l.crash_sev_id AS latest_sev, a.versions
FROM agg a
JOIN v f ON f.crash_id = a.crash_id AND f.report_version = 1
JOIN v l ON l.crash_id = a.crash_id AND l.report_version = a.top
WHERE a.has_first AND a.top > 1 AND f.crash_sev_id IS DISTINCT FROM l.crash_sev_id
"""


def severity_amendments(reports: DataFrame) -> DataFrame:
    """Crashes whose severity differs between version 1 and the current version."""
    per_crash = reports.groupBy("crash_id").agg(
        F.max(F.struct("report_version", "crash_sev_id")).alias("_last"),
        F.max(F.when(F.col("report_version") == 1, F.struct("crash_sev_id"))).alias("_first"),
        F.count_distinct("report_version").alias("versions"),
    )
    changed = (
        F.col("_first").isNotNull()
        & (F.col("_last.report_version") > 1)
        & ~F.col("_first.crash_sev_id").eqNullSafe(F.col("_last.crash_sev_id"))
    )
    return per_crash.where(changed).select(
        "crash_id",
        F.col("_first.crash_sev_id").alias("first_sev"),
        F.col("_last.crash_sev_id").alias("latest_sev"),
        "versions",
    )


COUNTY_DEATH_RANKING_SQL = f"""
WITH {_LATEST_CTE}
SELECT l.cnty_nm, CAST(coalesce(sum(u.death_cnt), 0) AS BIGINT) AS deaths,
       count(DISTINCT CASE WHEN u.death_cnt > 0 THEN u.crash_id END) AS fatal_crashes
FROM crash_units u JOIN latest l ON u.crash_id = l.crash_id
GROUP BY l.cnty_nm ORDER BY deaths DESC, l.cnty_nm NULLS LAST
"""


def county_death_ranking(units: DataFrame, reports: DataFrame) -> DataFrame:
    """Counties of the current report ranked by deaths on their crashes' unit rows.

    Units are summed per crash before the join, so a crash with many unit
    rows meets its single current report as one row.
    """
    per_crash = units.groupBy("crash_id").agg(
        F.sum("death_cnt").alias("_deaths"), F.max((F.col("death_cnt") > 0).cast("int")).alias("_fatal")
    )
    current = latest_reports(reports, "cnty_nm").select("crash_id", "cnty_nm")
    joined = per_crash.join(current, "crash_id")
    counted = joined.groupBy("cnty_nm").agg(
        F.coalesce(F.sum("_deaths"), F.lit(0)).cast("long").alias("deaths"),
        F.coalesce(F.sum(F.when(F.col("_fatal") == 1, 1)), F.lit(0)).cast("long").alias("fatal_crashes"),
    )
    return counted.orderBy(*ranking.measure_order(["deaths"], ["cnty_nm"]))


ALCOHOL_CRASHES_BY_COUNTY_SQL = f"""
WITH {_LATEST_CTE}
SELECT l.cnty_nm, count(DISTINCT l.crash_id) AS crashes FROM latest l
WHERE l.crash_id IN (SELECT crash_id FROM crash_units
                     WHERE contains(lower(contrib_factr_1_id), 'alcohol') OR contains(lower(contrib_factr_2_id), 'alcohol')
                        OR contains(lower(contrib_factr_p1_id), 'alcohol'))
GROUP BY l.cnty_nm
"""


def alcohol_crashes_by_county(units: DataFrame, reports: DataFrame) -> DataFrame:
    """Distinct alcohol-related crashes per county of the current report."""
    alcohol = units.where(L.contains_any_ignore_case(ALCOHOL_FACTORS, "alcohol")).select("crash_id").distinct()
    current = latest_reports(reports, "cnty_nm").select("crash_id", "cnty_nm")
    return current.join(alcohol, "crash_id", "left_semi").groupBy("cnty_nm").agg(F.count("*").alias("crashes"))


SPEED_LIMIT_FATAL_SHARE_SQL = f"""
WITH {_LATEST_CTE}
SELECT CASE WHEN crash_speed_limit > 0 THEN crash_speed_limit END AS speed_limit,
       count(*) AS crashes, count(*) FILTER (WHERE crash_sev_id = 'K - FATAL INJURY') AS fatal_crashes,
       CAST(count(*) FILTER (WHERE crash_sev_id = 'K - FATAL INJURY') AS DOUBLE) / count(*) AS fatal_share
FROM latest GROUP BY 1
"""


def speed_limit_fatal_share(reports: DataFrame) -> DataFrame:
    """Share of fatal crashes per posted speed limit (NULL: unknown) of the current report."""
    current = latest_reports(reports, "crash_speed_limit", "crash_sev_id")
    limit = F.when(F.col("crash_speed_limit") > 0, F.col("crash_speed_limit"))
    fatal = (F.col("crash_sev_id") == S.FATAL_SEVERITY).cast("long")
    counted = current.groupBy(limit.alias("speed_limit")).agg(
        F.count("*").alias("crashes"), F.coalesce(F.sum(fatal), F.lit(0)).alias("fatal_crashes")
    )
    return counted.withColumn("fatal_share", F.col("fatal_crashes").cast("double") / F.col("crashes"))


LATE_REPORT_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT crash_id, report_version, crash_ts, received_ts FROM crash_reports WHERE crash_ts IS NOT NULL)
SELECT strftime(DATE '1970-01-01' + CAST(floor(epoch_us(crash_ts) / 86400000000) AS INTEGER), '%Y-%m') AS crash_month,
       count(*) AS versions,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(crash_ts) > CAST(2592000000000 AS BIGINT)) AS late_versions,
       CAST(count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(crash_ts) > CAST(2592000000000 AS BIGINT)) AS DOUBLE) / count(*) AS late_share
FROM v GROUP BY 1
"""


def late_report_summary(reports: DataFrame) -> DataFrame:
    """Per crash month: report versions, those arriving over 30 days late, and their share."""
    versions = reports.where(F.col("crash_ts").isNotNull()).dropDuplicates(["crash_id", "report_version"])
    late = TP.is_late("received_ts", "crash_ts").cast("long")
    counted = versions.groupBy(TP.utc_month("crash_ts").alias("crash_month")).agg(
        F.count("*").alias("versions"), F.sum(late).alias("late_versions")
    )
    return counted.withColumn("late_share", F.col("late_versions").cast("double") / F.col("versions"))


PEDESTRIAN_DEATHS_BY_CITY_SQL = f"""
WITH {_LATEST_CTE}
SELECT l.city_nm, CAST(sum(u.death_cnt) AS BIGINT) AS pedestrian_deaths, count(DISTINCT u.crash_id) AS crashes
FROM crash_units u JOIN latest l ON u.crash_id = l.crash_id
WHERE u.unit_desc_id = 'PEDESTRIAN' AND u.death_cnt > 0
GROUP BY l.city_nm
"""


def pedestrian_deaths_by_city(units: DataFrame, reports: DataFrame) -> DataFrame:
    """Pedestrian deaths and crashes per city of the current report."""
    per_crash = (
        units.where((F.col("unit_desc_id") == S.PEDESTRIAN) & (F.col("death_cnt") > 0))
        .groupBy("crash_id")
        .agg(F.sum("death_cnt").alias("_deaths"))
    )
    current = latest_reports(reports, "city_nm").select("crash_id", "city_nm")
    return (
        per_crash.join(current, "crash_id")
        .groupBy("city_nm")
        .agg(F.sum("_deaths").cast("long").alias("pedestrian_deaths"), F.count("*").alias("crashes"))
    )


REPEAT_VIN_CRASH_TIMELINE_SQL = f"""
WITH {_LATEST_CTE},
pairs AS (SELECT DISTINCT vin, crash_id FROM crash_units WHERE regexp_full_match(vin, '[0-9A-HJ-NPR-Z]{{17}}')),
repeated AS (SELECT * FROM pairs WHERE vin IN (SELECT vin FROM pairs GROUP BY vin HAVING count(*) > 1))
SELECT vin, crash_id, crash_ts,
       CAST(row_number() OVER (PARTITION BY vin ORDER BY crash_ts NULLS LAST, crash_id) AS INTEGER) AS place
FROM repeated LEFT JOIN latest USING (crash_id)
"""


def repeat_vin_crash_timeline(units: DataFrame, reports: DataFrame) -> DataFrame:
    """For each valid VIN found in several crashes, those crashes in order of time."""
    pairs = units.where(L.valid_vin("vin")).select("vin", "crash_id").distinct()
    repeated = pairs.groupBy("vin").agg(F.count("*").alias("n")).where("n > 1").select("vin")
    times = latest_reports(reports, "crash_ts").select("crash_id", "crash_ts")
    order = Window.partitionBy("vin").orderBy(F.col("crash_ts").asc_nulls_last(), "crash_id")
    dated = pairs.join(repeated, "vin").join(times, "crash_id", "left")
    return dated.select("vin", "crash_id", "crash_ts", F.row_number().over(order).alias("place"))


CRASH_STATISTICS_YEARBOOK_SQL = f"""
WITH {_LATEST_CTE},
vehicles AS (SELECT crash_id, coalesce(max(tot_injry_cnt), 0) AS i, coalesce(max(death_cnt), 0) AS d
             FROM crash_units GROUP BY crash_id, unit_nbr),
facts AS (SELECT strftime(DATE '1970-01-01' + CAST(floor(epoch_us(crash_ts) / 86400000000) AS INTEGER), '%Y-%m') AS crash_month,
                 cnty_nm, coalesce(i, 0) AS i, coalesce(d, 0) AS d
          FROM latest LEFT JOIN (SELECT crash_id, sum(i) AS i, sum(d) AS d FROM vehicles GROUP BY crash_id) USING (crash_id))
SELECT CASE grouping(crash_month, cnty_nm) WHEN 3 THEN 'all' WHEN 1 THEN 'month' WHEN 2 THEN 'county' ELSE 'month_county' END AS level,
       crash_month, cnty_nm, count(*) AS crashes, count(*) FILTER (WHERE d > 0) AS fatal_crashes,
       CAST(sum(i) AS BIGINT) AS injuries, CAST(sum(d) AS BIGINT) AS deaths
FROM facts GROUP BY CUBE (crash_month, cnty_nm)
"""


def crash_statistics_yearbook(reports: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes, fatal crashes, injuries and deaths by month and county, with subtotals and the total.

    Crashes count by their current report and every unit counts once, with its highest counters.
    """
    vehicles = units.groupBy(*S.UNIT_KEY).agg(F.max("tot_injry_cnt").alias("i"), F.max("death_cnt").alias("d"))
    harmed = vehicles.groupBy("crash_id").agg(F.sum("i").alias("i"), F.sum("d").alias("d"))
    month = F.date_format(TP.utc_date("crash_ts"), "yyyy-MM").alias("crash_month")
    facts = latest_reports(reports, "crash_ts", "cnty_nm").join(harmed, "crash_id", "left")
    level = F.when(F.grouping_id() == 3, "all").when(F.grouping_id() == 1, "month").when(F.grouping_id() == 2, "county")
    totals = facts.select(month, "cnty_nm", "i", "d").cube("crash_month", "cnty_nm").agg(
        level.otherwise("month_county").alias("level"),
        F.count("*").alias("crashes"),
        F.count_if(F.col("d") > 0).alias("fatal_crashes"),
        F.coalesce(F.sum("i"), F.lit(0)).alias("injuries"),
        F.coalesce(F.sum("d"), F.lit(0)).alias("deaths"),
    )
    return totals.select("level", "crash_month", "cnty_nm", "crashes", "fatal_crashes", "injuries", "deaths")

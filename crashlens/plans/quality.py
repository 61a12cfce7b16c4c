"""Data-quality checks of the extracts: repeated and conflicting rows, orphans, junk values.

Row identity is "all columns equal, NULL equal to NULL", which is exactly how
Spark groups rows, so duplicates and conflicts are found with grouped
aggregations on the full row or on the unit key. Orphans are anti-joins on
the unit key. Nothing is gathered per group: every step is a shuffle with
partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schema as S
from crashlens.functions import labels as L



def _distinct_rows(units: DataFrame) -> DataFrame:
    """Distinct unit rows with how often each occurs."""
    return units.groupBy(*S.UNIT_COLUMNS).agg(F.count("*").alias("_copies"))


def _versions(units: DataFrame) -> DataFrame:
    """Per unit key: distinct row versions and total rows."""
    return (
        _distinct_rows(units)
        .groupBy(*S.UNIT_KEY)
        .agg(F.count("*").alias("versions"), F.sum("_copies").alias("rows"))
    )


UNIT_KEY_CONFLICTS_SQL = """
SELECT crash_id, unit_nbr, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS rows
FROM (SELECT crash_units.*, count(*) AS copies FROM crash_units GROUP BY ALL) d
GROUP BY crash_id, unit_nbr HAVING count(*) >= 2
"""


def unit_key_conflicts(units: DataFrame) -> DataFrame:
    """Unit keys seen with two or more different rows, with version and row counts."""
    return _versions(units).where(F.col("versions") >= 2).select(*S.UNIT_KEY, "versions", "rows")


UNIT_ROWS_DEDUPLICATED_SQL = """
SELECT d.* FROM (SELECT DISTINCT * FROM crash_units) d
JOIN (SELECT crash_id, unit_nbr FROM (SELECT DISTINCT * FROM crash_units) x
      GROUP BY crash_id, unit_nbr HAVING count(*) = 1) k
  ON d.crash_id = k.crash_id AND d.unit_nbr = k.unit_nbr
"""


def _tagged_unit_rows(units: DataFrame) -> DataFrame:
    """Distinct unit rows with ``status`` 'clean' (their key agrees) or 'quarantine'."""
    distinct = _distinct_rows(units).drop("_copies")
    versions = distinct.groupBy(*S.UNIT_KEY).agg(F.count("*").alias("_versions"))
    status = F.when(F.col("_versions") == 1, F.lit("clean")).otherwise(F.lit("quarantine"))
    return distinct.join(versions, list(S.UNIT_KEY)).select(*S.UNIT_COLUMNS, status.alias("status"))


def split_unit_rows(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per agreeing key, and every distinct row of conflicting keys."""
    tagged = _tagged_unit_rows(units)
    clean = tagged.where(F.col("status") == "clean").drop("status")
    quarantine = tagged.where(F.col("status") == "quarantine").drop("status")
    return clean, quarantine


def unit_rows_deduplicated(units: DataFrame) -> DataFrame:
    """Clean unit table: one row per unit key whose rows all agree."""
    return split_unit_rows(units)[0]


def write_unit_split(units: DataFrame, path: str) -> tuple[str, str]:
    """Write the clean and quarantine tables in one pass, replacing both.

    They are the two partitions ``status=clean`` and ``status=quarantine`` of
    one Parquet table at ``path``; their folders are returned.
    """
    _tagged_unit_rows(units).write.mode("overwrite").partitionBy("status").parquet(path)
    return f"{path}/status=clean", f"{path}/status=quarantine"


def _profile_one(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, rows, nulls, distinct_values, sentinels) for one table."""
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}

    def as_text(c: str, dtype: T.DataType):
        value = F.col(c)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            # -0.0 and 0.0 are one value, as Spark's own grouping treats them.
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)
        if isinstance(dtype, T.TimestampType):
            # As an instant: local time names two instants alike when clocks go back.
            value = F.unix_micros(value)
        text = value.cast("string")
        # Long texts are told apart by their digest, which is all that is shuffled.
        return F.when(F.octet_length(text) > 64, F.sha2(text, 256)).otherwise(text)

    long_form = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), as_text(f.name, f.dataType).alias("value"))
                    for f in df.schema.fields
                ]
            )
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    per_value = long_form.groupBy("column_name", "value").agg(F.count("*").alias("_n"))
    is_text = F.col("column_name").isin(*text_cols) if text_cols else F.lit(False)
    sentinel = is_text & F.col("value").isin(*S.PROFILE_SENTINELS)
    stats = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(sentinel, F.col("_n"))), F.lit(0)).alias("sentinels"),
    )
    # Every column appears, with zero counts when the table has no rows.
    columns = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    complete = F.broadcast(columns).join(stats, "column_name", "left")
    return complete.select(
        F.lit(name).alias("table_name"),
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct_values", "sentinels")],
    )


def column_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, NULL, distinct and sentinel counts for every column of every table.

    Each table is turned into (column, value) cells and counted per distinct
    cell first, so the shuffle carries one partial row per distinct value per
    task, however many rows repeat it.
    """
    return reduce(DataFrame.unionByName, [_profile_one(n, df) for n, df in tables.items()])


ORPHAN_CHILD_ROWS_SQL = """
SELECT 'crash_persons' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.crash_id = c.crash_id AND u.unit_nbr = c.unit_nbr)) AS orphan_rows
FROM crash_persons c
UNION ALL
SELECT 'crash_charges', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.crash_id = c.crash_id AND u.unit_nbr = c.unit_nbr))
FROM crash_charges c
UNION ALL
SELECT 'crash_endorsements', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.crash_id = c.crash_id AND u.unit_nbr = c.unit_nbr))
FROM crash_endorsements c
UNION ALL
SELECT 'crash_restrictions', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.crash_id = c.crash_id AND u.unit_nbr = c.unit_nbr))
FROM crash_restrictions c
UNION ALL
SELECT 'crash_damages', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.crash_id = c.crash_id))
FROM crash_damages c
"""


def _orphans(name: str, child: DataFrame, parents: DataFrame, key: list[str]) -> DataFrame:
    # Child rows are counted per key before the join, so copies of one key
    # reach the join as a single row.
    counted = child.groupBy(*key).agg(F.count("*").alias("_n"))
    hit = parents.select(*key).distinct().withColumn("_hit", F.lit(True))
    tagged = counted.join(hit, key, "left")
    return tagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
    ).select(F.lit(name).alias("table_name"), "rows", "orphan_rows")


def orphan_child_rows(
    units: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    damages: DataFrame,
    endorsements: DataFrame,
    restrictions: DataFrame,
) -> DataFrame:
    """Rows of dependent extracts with no matching unit (damages: no matching crash)."""
    unit_key = list(S.UNIT_KEY)
    parts = [
        _orphans(S.PERSONS, persons, units, unit_key),
        _orphans(S.CHARGES, charges, units, unit_key),
        _orphans(S.ENDORSEMENTS, endorsements, units, unit_key),
        _orphans(S.RESTRICTIONS, restrictions, units, unit_key),
        _orphans(S.DAMAGES, damages, units, ["crash_id"]),
    ]
    return reduce(DataFrame.unionByName, parts)


UNITS_WITHOUT_DRIVER_SQL = """
SELECT DISTINCT crash_id, unit_nbr FROM crash_units u
WHERE NOT EXISTS (SELECT 1 FROM crash_persons p WHERE p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr)
"""


def units_without_driver(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Unit keys with no primary-person row."""
    keys = units.select(*S.UNIT_KEY).distinct()
    return keys.join(persons.select(*S.UNIT_KEY).distinct(), list(S.UNIT_KEY), "left_anti")


CRASH_REPORT_COVERAGE_SQL = """
SELECT crash_id, 'no_report' AS issue FROM (SELECT DISTINCT crash_id FROM crash_units) u
WHERE crash_id NOT IN (SELECT crash_id FROM crash_reports)
UNION ALL
SELECT crash_id, 'no_units' FROM (SELECT DISTINCT crash_id FROM crash_reports) r
WHERE crash_id NOT IN (SELECT crash_id FROM crash_units)
"""


def crash_report_coverage(units: DataFrame, reports: DataFrame) -> DataFrame:
    """Crashes with units but no report, and crashes with reports but no units."""
    u = units.select("crash_id").distinct().withColumn("_u", F.lit(True))
    r = reports.select("crash_id").distinct().withColumn("_r", F.lit(True))
    both = u.join(r, "crash_id", "full")
    issue = F.when(F.col("_r").isNull(), F.lit("no_report")).when(F.col("_u").isNull(), F.lit("no_units"))
    return both.select("crash_id", issue.alias("issue")).where(F.col("issue").isNotNull())


INVALID_DRIVER_ZIPS_SQL = """
SELECT drvr_zip, count(*) AS rows FROM crash_persons
WHERE drvr_zip IS NOT NULL AND NOT (length(drvr_zip) = 5 AND regexp_full_match(drvr_zip, '[0-9]{5}'))
GROUP BY drvr_zip
"""


def invalid_driver_zips(persons: DataFrame) -> DataFrame:
    """Driver ZIP values that are not five plain digits, with their row counts."""
    bad = persons.where(F.col("drvr_zip").isNotNull() & ~L.plain_zip("drvr_zip"))
    return bad.groupBy("drvr_zip").agg(F.count("*").alias("rows"))


INJURY_TOTAL_MISMATCHES_SQL = """
SELECT crash_id, unit_nbr, tot_injry_cnt,
       CAST(incap_injry_cnt + nonincap_injry_cnt + poss_injry_cnt AS INTEGER) AS component_sum
FROM crash_units
WHERE incap_injry_cnt IS NOT NULL AND nonincap_injry_cnt IS NOT NULL AND poss_injry_cnt IS NOT NULL
  AND tot_injry_cnt IS NOT NULL
  AND tot_injry_cnt <> CAST(incap_injry_cnt AS BIGINT) + nonincap_injry_cnt + poss_injry_cnt
"""


def injury_total_mismatches(units: DataFrame) -> DataFrame:
    """Unit rows whose total injuries differ from incapacitating + non-incapacitating + possible."""
    parts = ["incap_injry_cnt", "nonincap_injry_cnt", "poss_injry_cnt"]
    total = reduce(lambda a, b: a + b, [F.col(c).cast("long") for c in parts])
    complete = L.all_of([F.col(c).isNotNull() for c in [*parts, "tot_injry_cnt"]])
    return units.where(complete & (F.col("tot_injry_cnt").cast("long") != total)).select(
        "crash_id", "unit_nbr", "tot_injry_cnt", total.cast("int").alias("component_sum")
    )


UNIT_ROWS_QUARANTINE_SQL = """
SELECT d.* FROM (SELECT DISTINCT * FROM crash_units) d
JOIN (SELECT crash_id, unit_nbr FROM (SELECT DISTINCT * FROM crash_units) x
      GROUP BY crash_id, unit_nbr HAVING count(*) > 1) k
  ON d.crash_id = k.crash_id AND d.unit_nbr = k.unit_nbr
"""


def unit_rows_quarantine(units: DataFrame) -> DataFrame:
    """Every distinct row of unit keys whose rows disagree."""
    return split_unit_rows(units)[1]


CHARGED_PERSONS_WITHOUT_RECORD_SQL = """
SELECT crash_id, unit_nbr, prsn_nbr FROM crash_charges
EXCEPT SELECT crash_id, unit_nbr, prsn_nbr FROM crash_persons
"""


def charged_persons_without_record(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons named on a charge but absent from the person extract, each once.

    A charge without a person number names a person the extract can't hold, and is listed too.
    """
    return charges.select(*S.PERSON_KEY).subtract(persons.select(*S.PERSON_KEY))

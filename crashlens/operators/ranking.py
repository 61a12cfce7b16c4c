"""Ranking operators: ordered results, top-k, rank slices, leaders per group.

Rankings order by a measure descending and break ties by the key ascending,
NULLs last, so results do not depend on partitioning or input order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import ensure_checkpoint_dir


def measure_order(measures: list[str], keys: list[str]) -> list[Column]:
    """Measures descending (NULLs last), then keys ascending (NULLs last)."""
    return [F.col(m).desc_nulls_last() for m in measures] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows of a ranking; planned as one top-k node, not a full sort."""
    return df.orderBy(*order).limit(k)


def rank_slice(df: DataFrame, order: list[Column], skip: int, take: int) -> DataFrame:
    """Rows ``skip + 1`` to ``skip + take`` of a ranking (e.g. places 3 to 5)."""
    return df.orderBy(*order).offset(skip).limit(take)


def top_k_with_place(df: DataFrame, order: list[Column], k: int, place: str = "place") -> DataFrame:
    """Top ``k`` rows with their 1-based place; the window sees at most ``k`` rows."""
    head = top_k(df, order, k)
    return head.withColumn(place, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_place(df: DataFrame, order: list[Column], place: str = "place") -> DataFrame:
    """Full ranking with a 1-based place, numbered without a single-task window.

    The rows are range-partitioned and sorted, materialised once with a
    checkpoint so that partition contents are fixed, and numbered as the
    row's position in its partition plus the sizes of all earlier partitions.
    Only one count per partition is gathered, so no task sees all rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_part").select(
        "*", (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("int").alias(place)
    )
    return numbered.drop("_part", "_mid", "_off").orderBy(place)


def top_per_group(df: DataFrame, group: list[str], measure: str) -> DataFrame:
    """Rows whose measure equals the largest of their group, ties kept.

    The group maxima come from a partial aggregation and are joined back, so a
    large group is never gathered into one task.
    """
    best = df.groupBy(*group).agg(F.max(measure).alias("_best"))
    cond = [df[g].eqNullSafe(best[g]) for g in group] + [df[measure] == best["_best"]]
    return df.join(best, cond, "left_semi")

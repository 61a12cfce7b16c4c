"""Exploratory jobs over very large extracts: sketches, samples, VIN links, hot spots.

These answer questions where an exact answer is either not defined (a
clustering, a sample) or not worth its cost (distinct counts per make on a
dashboard), each with a stated accuracy.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators import clustering, graph, sketches
from crashlens.plans.reports import latest_reports


def approx_distinct_vins_by_make(units: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact unit rows and approximate distinct VINs (HyperLogLog++) per make.

    With ``rsd`` = 1% the estimate stays within 5% of the true count for
    practically every make, and small counts are exact.
    """
    return (
        units.where(F.col("veh_make_id").isNotNull())
        .groupBy("veh_make_id")
        .agg(F.count("*").alias("units"), sketches.approx_distinct("vin", rsd).alias("approx_vins"))
    )


def frequent_charge_texts(charges: DataFrame, min_share: float = 0.01, error: float = 0.005) -> DataFrame:
    """Charge texts making up at least ``min_share`` of non-NULL charges, with estimated counts.

    No text below ``min_share - error`` is listed. Spark's frequent-items sketch tracks many more
    texts than can be listed, which keeps its counts well within half of ``error``.
    """
    most = math.ceil(1 / (min_share - error))
    known = charges.where(F.col("charge").isNotNull())
    sketch = known.agg(F.expr(f"approx_top_k(charge, {most}, {50 * most})").alias("top"), F.count("*").alias("n"))
    listed = sketch.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= (min_share - error / 2) * F.col("n"))
    return listed.select(F.col("t.item").alias("charge"), F.col("t.count").alias("est_rows"))


def stratified_unit_sample(units: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Reproducible sample of unit rows with the same ``fraction`` in every body-style stratum."""
    return sketches.bernoulli_sample(units, fraction, seed)


def vin_linked_crash_groups(units: DataFrame) -> DataFrame:
    """Crashes linked through shared valid VINs, grouped transitively.

    Each VIN links its crashes as a star around its smallest crash (not as all
    pairs), which keeps the edge count linear in the number of crash-VIN
    pairs; connected components then follow links through any number of steps.
    """
    pairs = units.where(L.valid_vin("vin")).select("vin", "crash_id").distinct()
    hubs = pairs.groupBy("vin").agg(F.min("crash_id").alias("hub"))
    edges = pairs.join(hubs, "vin").where(F.col("crash_id") != F.col("hub")).select(
        F.col("crash_id").alias("src"), F.col("hub").alias("dst")
    )
    groups = graph.connected_components(edges)
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("crash_id"), F.col("component").alias("group_id"), "group_size"
    )


def crash_location_clusters(reports: DataFrame, k: int = 50, seed: int = 7) -> DataFrame:
    """Hot-spot clusters of current crash locations (degrees, Euclidean), k or fewer."""
    current = latest_reports(reports, "latitude", "longitude")
    points = current.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0))
    ).select("crash_id", "latitude", "longitude")
    clustered = clustering.kmeans_2d(points, "latitude", "longitude", k, seed)
    return clustered.select(
        "crash_id",
        "cluster",
        F.col("centre_x").alias("centre_lat"),
        F.col("centre_y").alias("centre_lon"),
    )

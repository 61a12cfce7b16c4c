"""K-means clustering of 2-D points that ends at a stable partition.

Spark ML's ``KMeans`` (k-means|| seeding, distributed Lloyd rounds) gives the
starting centres. They are then moved until the partition satisfies the k-means
fixed-point laws: every cluster is non-empty, each centre is the mean of its
members, and every point sits with its nearest centre. A cluster that empties
is re-seeded with the point farthest from its centre.

Plain Lloyd rounds need more scans the denser the points are. Here one scan of
all points yields each cluster's mean and, from the points beside the borders
between clusters, how the means react when centres move. Far from rest, a Newton
step on these figures replaces many rounds. Near rest, only points close to a
border can change cluster: a bounded number of them is fetched, and Lloyd rounds
over these and the sums of all others equal rounds over all points. The last
scan checks the result against every point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.session import ensure_checkpoint_dir, spread_for_iterations

# Most border points fetched at a time; never more than a quarter of all points.
BORDER_POINTS = 200_000
# Rounds of Spark ML's k-means, and leaps (Newton steps, stretched moves) after them. All further moves are Lloyd rounds.
FIRST_ROUNDS = 20
LEAPS = 100
# Half the width of the strip along a border, as a share of the distance between its centres.
STRIP = 0.05
# Margins are counted in quarter octaves from 2**-60 to 2**40.
LEVELS = 400

_SUMS = ("n", "x", "y", "cost", "strip_n", "strip_x", "strip_y", "strip_xx", "strip_xy", "strip_yy")


def _nearest(x: str, y: str, centres: list[tuple[float, float]]) -> Column:
    """Struct (distance squared, index) of the nearest centre; ties go to the lower index."""
    options = [
        F.struct(
            ((F.col(x) - F.lit(cx)) * (F.col(x) - F.lit(cx)) + (F.col(y) - F.lit(cy)) * (F.col(y) - F.lit(cy))).alias(
                "d"
            ),
            F.lit(i).alias("i"),
        )
        for i, (cx, cy) in enumerate(centres)
    ]
    return F.array_min(F.array(*options))


def _two_nearest(xy: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per point: nearest centre (ties: lower index), second nearest, and both squared distances."""
    found = []
    for start in range(0, max(len(xy), 1), 5000):
        part = xy[start : start + 5000]
        d = (part[:, :1] - centres[:, 0]) ** 2 + (part[:, 1:] - centres[:, 1]) ** 2
        rows = np.arange(len(part))
        own = d.argmin(axis=1)
        near = d[rows, own]
        d[rows, own] = np.inf
        other = d.argmin(axis=1)
        found.append((own, other, near, d[rows, other]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _coordinates(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([c.to_numpy() for c in batch.columns[:2]]).astype(float)


def _scan(places: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums per nearest and second nearest centre, and the number of points per level of margin.

    Sums are of offsets from the nearest centre. A point's margin is how much
    farther away its second nearest centre is.
    """
    k = len(centres)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, levels = np.zeros((len(_SUMS), k * k)), np.zeros(LEVELS)
        for batch in batches:
            xy = _coordinates(batch)
            own, other, near, far = _two_nearest(xy, centres)
            pair = own * k + other
            x, y = (xy - centres[own]).T
            strip = far - near <= 2 * STRIP * ((centres[own] - centres[other]) ** 2).sum(axis=1)
            for i, v in enumerate((np.ones(len(x)), x, y, near)):
                sums[i] += np.bincount(pair, v, k * k)
            x, y, pair = x[strip], y[strip], pair[strip]
            for i, v in enumerate((np.ones(len(x)), x, y, x * x, x * y, y * y), 4):
                sums[i] += np.bincount(pair, v, k * k)
            margin = np.maximum(np.sqrt(far) - np.sqrt(near), 2.0**-60)
            levels += np.bincount(np.clip(4 * (np.log2(margin) + 60), 0, LEVELS - 1).astype(int), minlength=LEVELS)
        # The levels follow the pairs of centres, with their counts as n.
        every = np.hstack([sums, np.vstack([levels, np.zeros((len(_SUMS) - 1, LEVELS))])])
        keys = np.flatnonzero(every[0])
        yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, every[:, keys])], ["key", *_SUMS])

    schema = "key long, " + ", ".join(f"{c} double" for c in _SUMS)
    total = np.zeros((k * k + LEVELS, len(_SUMS)))
    for row in places.mapInArrow(add_up, schema).groupBy("key").agg(*[F.sum(c) for c in _SUMS]).collect():
        total[row["key"]] = row[1:]
    return total[: k * k].reshape(k, k, -1), total[k * k :, 0]


def _near_borders(places: DataFrame, centres: np.ndarray, margin: float) -> np.ndarray:
    """Rows (x, y, number of points) of the places whose margin is below ``margin``."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, a, b = _two_nearest(_coordinates(batch), centres)
            yield batch.filter(pa.array(np.sqrt(b) - np.sqrt(a) < margin))

    found = places.mapInArrow(near, places.schema).groupBy(*places.columns).count().toArrow()
    return np.column_stack([_coordinates(found), found["count"].to_numpy()])


def _newton_step(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Move of all centres towards rest, from the sums of ``_scan``.

    The second derivative of the squared distances is each cluster's size less
    what passes over its borders when centres move. Where it is negative the
    step still goes downhill, which leads away from saddle points.
    """
    k = len(centres)
    size = sums[:, :, 0].sum(axis=1)
    second = np.zeros((k, k, 2, 2))
    second[range(k), range(k)] = size[:, None, None] * np.eye(2)
    for i, j in zip(*np.nonzero(sums[:, :, 4])):
        n, x, y, xx, xy, yy = sums[i, j, 4:]
        gap = centres[i] - centres[j]
        if not gap.any():
            continue
        weight = 1 / (2 * STRIP * (gap @ gap))
        own, first = np.array([[xx, xy], [xy, yy]]), np.array([x, y])
        across = own + np.outer(first, gap)
        second[i, i] -= weight * own
        second[j, j] -= weight * (across + np.outer(gap, first) + n * np.outer(gap, gap))
        second[i, j] += weight * across
        second[j, i] += weight * across.T
    values, vectors = np.linalg.eigh(second.transpose(0, 2, 1, 3).reshape(2 * k, 2 * k))
    pull = vectors.T @ sums[:, :, 1:3].sum(axis=1).ravel()
    return (vectors @ (pull / np.maximum(np.abs(values), 0.003 * size.mean()))).reshape(k, 2)


def _farthest(moves: np.ndarray) -> float:
    return float(np.hypot(moves[:, 0], moves[:, 1]).max())


def _rounds_at_borders(near: np.ndarray, totals: np.ndarray, start: np.ndarray, reach: float) -> np.ndarray:
    """Lloyd rounds from ``start`` until rest, or until a centre has moved by ``reach``.

    ``near`` holds all points that can change cluster before that, ``totals``
    each cluster's number of points and sums of offsets from ``start``. Most
    rounds only look at the part of ``near`` that the present pace can affect.
    """

    def add_up(points: np.ndarray, own: np.ndarray) -> np.ndarray:
        n, offsets = points[:, 2], points[:, :2] - start[own]
        return np.column_stack([np.bincount(own, n * v, len(start)) for v in (np.ones(len(n)), *offsets.T)])

    def means(sums: np.ndarray) -> np.ndarray:
        return start + sums[:, 1:] / np.maximum(sums[:, :1], 1)

    others = totals - add_up(near, _two_nearest(near[:, :2], start)[0])
    centres = start
    while True:
        own, _, a, b = _two_nearest(near[:, :2], centres)
        sums = others + add_up(near, own)
        base, centres = centres, means(sums)
        within = 10 * _farthest(centres - base)
        active = np.sqrt(b) - np.sqrt(a) <= 2 * within
        part, own = near[active], own[active]
        settled = sums - add_up(part, own)
        while _farthest(centres - base) <= within:
            now = _two_nearest(part[:, :2], centres)[0]
            if _farthest(centres - start) >= reach or (now == own).all():
                return centres
            own = now
            centres = means(settled + add_up(part, own))
        if _farthest(centres - start) >= reach:
            return centres


def kmeans_2d(
    points: DataFrame,
    x: str,
    y: str,
    k: int,
    seed: int = 7,
    max_rounds: int = 1000,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Cluster ``points`` on (x, y); adds ``cluster`` (int) and the centre columns ``centre_x``, ``centre_y``.

    With fewer than ``k`` distinct points there are as many clusters as points.
    ``points`` is computed once and kept in the checkpoint folder. Centres that
    still move after ``max_rounds`` scans are an error, not a result.
    """
    ensure_checkpoint_dir(points.sparkSession)
    pts = spread_for_iterations(points).checkpoint()
    k = pts.select(x, y).distinct().limit(k).count()
    # Spark ML's k-means needs at least two clusters.
    if k <= 1:
        # The single centre is the mean of all points, taken as scalar subqueries.
        single = pts.select(
            *points.columns,
            F.lit(0).alias("cluster"),
            pts.agg(F.avg(x)).scalar().alias("centre_x"),
            pts.agg(F.avg(y)).scalar().alias("centre_y"),
        )
        return single if k == 1 else single.where(F.lit(False))
    places = pts.select(x, y).persist()
    try:
        assembled = VectorAssembler(inputCols=[x, y], outputCol="_features").transform(places).select("_features")
        first = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=min(FIRST_ROUNDS, max_rounds)).fit(assembled)
        centres = np.array(first.clusterCenters(), dtype=float)
        centres = np.vstack([centres, np.repeat(centres[-1:], k - len(centres), axis=0)])
        best, fallback, leaps, longest, stretch = np.inf, None, LEAPS, None, 2
        for _ in range(max_rounds):
            sums, levels = _scan(places, centres)
            totals = sums[:, :, :3].sum(axis=1)
            size, cost = totals[:, 0], sums[:, :, 3].sum()
            if fallback is not None and (cost > best or not size.all()):
                # The last leap went too far: take the Lloyd rounds instead, and shorter leaps from then on.
                centres, fallback, best, longest, stretch = fallback, None, np.inf, longest / 4, 2
                continue
            best, fallback = cost, None
            if not size.all():
                empty = np.flatnonzero(size == 0)
                far = (
                    places.select(x, y, _nearest(x, y, centres.tolist())["d"].alias("d"))
                    .dropDuplicates([x, y])
                    .orderBy(F.col("d").desc(), F.col(x), F.col(y))
                    .limit(len(empty))
                    .collect()
                )
                centres = centres + totals[:, 1:] / np.maximum(size, 1)[:, None]
                centres[empty[: len(far)]] = [(row[x], row[y]) for row in far]
                best = np.inf
                continue
            means = centres + totals[:, 1:] / size[:, None]
            shift = _farthest(means - centres)
            # Lower ends of the levels; the lowest one also holds margins of zero.
            margins = np.where(np.arange(LEVELS) > 0, 2.0 ** (np.arange(LEVELS) / 4 - 60), 0.0)
            if shift <= tolerance or 4 * shift < margins[np.flatnonzero(levels)[0]]:
                # No point is so close to a border that the last move could change its cluster.
                centres = means
                break
            most = min(BORDER_POINTS, size.sum() / 4)
            reach = margins[np.searchsorted(np.cumsum(levels), most, side="right")] / 2
            step = _newton_step(centres, sums)
            longest = longest or np.sqrt(cost / size.sum()) / 2
            if leaps and _farthest(step) > reach:
                fallback, leaps = means, leaps - 1
                centres = centres + step * min(1.0, longest / _farthest(step))
                longest *= 1.5
                continue
            moved = _rounds_at_borders(_near_borders(places, centres, 2 * reach), totals, centres, reach)
            if leaps and _farthest(moved - centres) >= reach:
                # Still on the way when the fetched points ran out: go on in the same direction.
                fallback, leaps = moved, leaps - 1
                centres = centres + stretch * (moved - centres)
                stretch *= 2
            else:
                centres = moved
        else:
            raise RuntimeError(f"cluster centres still move after {max_rounds} rounds")

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = _two_nearest(_coordinates(batch.select([x, y])), centres)[0]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int32())], [*batch.schema.names, "cluster"])

        labelled = pts.mapInArrow(assign, T.StructType([*pts.schema.fields, T.StructField("cluster", T.IntegerType())]))
        means = labelled.groupBy("cluster").agg(F.avg(x).alias("centre_x"), F.avg(y).alias("centre_y"))
        return labelled.join(F.broadcast(means), "cluster")
    finally:
        places.unpersist()

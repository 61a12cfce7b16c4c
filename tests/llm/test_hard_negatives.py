import math
import random

import pytest
from pyspark.sql import functions as F

from crashlens.llm.hard_negatives import mine_hard_negatives

ROWS = "vec_id long, embedding array<float>, label int"


def slow_negatives(rows, step, k=5):
    """Hard negatives by scoring every anchor with every row."""
    valid = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, a, label in valid:
        if anchor % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in valid if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            window = [(n, i) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(window[:k], 1)}
    return out


@pytest.mark.parametrize("steps, dimensions", [(4, 3), (1000, 20)])
def test_negatives_equal_all_pairs(spark, steps, dimensions):
    r = random.Random(dimensions)
    # Few distinct values give many ties.
    rows = [(i, [r.randint(-steps, steps) / steps for _ in range(dimensions)], r.randrange(3)) for i in range(700)]
    rows += [(700 + i, rows[0][1], i % 2) for i in range(60)]
    rows += [(800, None, 1), (810, [None] * dimensions, 1), (820, [math.nan] * dimensions, 1), (830, [math.inf] * dimensions, 1), (840, rows[5][1], None), (850, [0.5], 1), (860, [], 2), (870, [100.0] * dimensions, 0)]
    expected = slow_negatives(rows, 10)
    table = spark.createDataFrame(rows, ROWS).withColumn("id", F.lit("clash")).withColumn("windows", F.lit(1))
    found = mine_hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(expected) > 500
    assert set(map(tuple, found)) == expected


def test_repeated_rows_count_once(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [0.9, 0.0], 1)]
    found = mine_hard_negatives(spark.createDataFrame(rows * 3 + [(None, [1.0, 0.0], 1)], ROWS), F.col("vec_id") == 1)
    assert list(map(tuple, found.collect())) == [(1, 2, 1, 3, 256 * 256, 230 * 256)]


def test_no_rows_and_no_anchors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") == 1).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, [1.0], 0), (2, [1.0], 0)], ROWS), F.lit(False)).count() == 0

"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are 64 bits, cut into segments. The search looks up each query's segments
at distance 0, one after another, then all at distance 1, and so on. A code not
found by then differs in more than r bits in the segments done at radius r, and
in r bits at least in the others. Full distances are verified in the lookup's join, which
drops codes farther than the query's k-th distance so far. A query is done
once its k-th distance is below the sum of these bits.

Equal codes are indexed once, with their k smallest ids, so a code that very
many rows share adds a few rows to the index.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.common import saved, table

BITS = 64


def _projections(vector: Column) -> Column:
    """``BITS`` sums of all values of a vector, each with its own fixed pattern of random signs."""

    def total(bit: Column) -> Column:
        signed = F.transform(vector, lambda x, i: F.when(F.xxhash64(bit, i) % 2 == 0, x).otherwise(-x).cast("double"))
        return F.aggregate(signed, F.lit(0.0), lambda a, b: a + F.coalesce(b, F.lit(0.0)))

    return F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), total)


def sign_code(vector: Column) -> Column:
    """The signs of a vector's values as a code: bit i is set if value i is positive.

    Vectors of more than 64 values are first projected to 64, so that every value counts.
    """
    values = F.when(F.size(vector) > BITS, _projections(vector)).otherwise(vector)
    bits = F.transform(values, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def _segments(code: str, width: int) -> Column:
    mask = (1 << width) - 1
    return F.array(*(F.shiftrightunsigned(code, i * width).bitwiseAND(F.lit(mask)) for i in range(BITS // width)))


def _first_seen(width: int) -> Column:
    """Whether (radius, segment) is the first lookup that finds the pair, so it is verified once."""
    differences = F.transform(F.zip_with(_segments("q", width), _segments("code", width), lambda a, b: a.bitwiseXOR(b)), lambda x, i: F.struct(F.bit_count(x).alias("radius"), i.alias("segment")))
    return F.array_min(differences) == F.struct("radius", "segment")


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10, segments: int = 4) -> DataFrame:
    """(query_id, rank, id, distance): the ``k`` nearest of ``codes`` for every query.

    Both tables have ``id`` and ``code`` (long). Neighbours are ordered by Hamming distance, then id, and a
    query's own row counts if ``codes`` has it. With fewer than ``k`` codes all are returned.
    Rows with a NULL code are neither searched nor found; repeated query rows are answered
    once and repeated code rows are neighbours each. Use about 64 / log2(number of codes) ``segments``, a divisor of 64.
    """
    width = BITS // segments
    nearest_ids = Window.partitionBy("code").orderBy("id")
    index = saved(codes.where("code is not null").select("id", "code").withColumn("copy", F.row_number().over(nearest_ids)).where(F.col("copy") <= k))
    wanted = min(k, index.count())
    distinct = saved(index.where("copy = 1").select("code", F.posexplode(_segments("code", width)).alias("segment", "value")))
    rows_of = index.groupBy("code").agg(F.count(F.lit(1)).alias("copies"))
    asked = saved(queries.where("code is not null").select(F.col("code").alias("q")).distinct())
    found, left, step = None, asked.withColumn("most", F.lit(BITS)), 0
    while wanted and step < segments * (width + 1) and left.limit(1).count():
        radius, segment = divmod(step, segments)
        # Flips at this radius are at most C(width, radius) numbers.
        flips = F.broadcast(queries.sparkSession.createDataFrame([(sum(1 << b for b in bits),) for bits in combinations(range(width), radius)], "flip long"))
        probes = left.select("q", "most", _segments("q", width)[segment].alias("own")).join(flips).select("q", "most", F.lit(segment).alias("segment"), F.col("own").bitwiseXOR(F.col("flip")).alias("value"))
        hits = probes.join(distinct, ["segment", "value"]).where(F.bit_count(F.col("q").bitwiseXOR(F.col("code"))) <= F.col("most")).withColumn("radius", F.lit(radius)).where(_first_seen(width))
        measured = hits.select("q", "code", F.bit_count(F.col("q").bitwiseXOR(F.col("code"))).alias("distance")).join(rows_of, "code")
        measured = measured if found is None else measured.unionByName(found)
        # With its copies counted, a code is needed only while fewer than k rows are strictly nearer.
        nearer = Window.partitionBy("q").orderBy("distance").rangeBetween(Window.unboundedPreceding, -1)
        found = saved(measured.withColumn("nearer", F.coalesce(F.sum("copies").over(nearer), F.lit(0))).where(F.col("nearer") < wanted).drop("nearer"))
        reached = found.groupBy("q").agg(F.max("distance").alias("kth"), F.sum("copies").alias("n")).where(F.col("n") >= wanted)
        left = saved(left.select("q").join(reached, "q", "left").where(F.col("kth").isNull() | (F.col("kth") > step)).select("q", F.coalesce("kth", F.lit(BITS)).alias("most")))
        step += 1
    if found is None:
        found = asked.select("q", F.col("q").alias("code"), F.lit(0).alias("distance"), F.lit(0).cast("long").alias("copies")).limit(0)
    ranked = Window.partitionBy("q").orderBy("distance", "id")
    best = found.join(index, "code").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    ids = queries.select(F.col("id").alias("query_id"), F.col("code").alias("q")).distinct()
    return ids.join(best, "q").select("query_id", "rank", "id", "distance")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings, by the signs of their values, for every hundredth one."""
    codes = saved(table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")))
    return nearest_codes(codes.where("id % 100 = 0"), codes, k=10)

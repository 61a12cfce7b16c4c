"""Balanced shards: groups that must stay together go, largest first, to the least-loaded shard.

Groups are many, so the driver schedules a bounded number of items instead.
Large groups are items of their own. Small groups are gathered by a hash into a
fixed number of bundles. A group larger than a shard's fair share cannot stay whole; it is
cut into as few parts as keep each within a share.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import digest_pair, number_within, saved, table

#: Small groups are scheduled as this many bundles for each shard.
BUNDLES_PER_SHARD = 512


def least_loaded(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Longest-processing-time schedule: item -> shard for (size, item) pairs."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, item in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(rows: DataFrame, shards: int, size_column: str, group_columns: list[str], order_columns: list[str]) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards get nearly equal sums of ``size_column``. Rows equal in
    ``group_columns``, NULLs included, share a shard unless the group is larger than a
    fair share. ``order_columns`` should tell rows apart; equal rows get slots
    in any order. ``rows`` is read several times, so pass saved rows; it must have no columns
    named shard, slot or item. An empty table gives no rows.
    """
    spark = rows.sparkSession
    bundles = shards * BUNDLES_PER_SHARD
    g1, g2 = digest_pair(*(F.col(c) for c in group_columns))
    keyed = rows.withColumn("_g1", g1).withColumn("_g2", g2)
    groups = saved(keyed.groupBy("_g1", "_g2").agg(F.sum(size_column).alias("_size"), F.count(F.lit(1)).alias("_n")))
    total = groups.agg(F.sum("_size")).first()[0] or 0
    # Fewer than ``bundles`` groups can each hold over 1/bundles of the total.
    large = groups.where(F.col("_size") > total / bundles).orderBy("_g1", "_g2").collect()
    parts, size_of, item = [], [], bundles
    for g in large:
        n = min(g["_n"], -(-g["_size"] * shards // max(total, 1)))
        parts.append((g["_g1"], g["_g2"], item, n))
        size_of += [(g["_size"] // n, item + i) for i in range(n)]
        item += n
    split = F.broadcast(spark.createDataFrame(parts, "_g1 long, _g2 long, _first long, _parts long"))
    bundle = F.pmod(F.col("_g1"), F.lit(bundles))
    small = groups.join(split, ["_g1", "_g2"], "left_anti").groupBy(bundle.alias("item")).agg(F.sum("_size").alias("size"))
    size_of += [(r["size"], r["item"]) for r in small.collect()]
    placed = F.broadcast(spark.createDataFrame(list(least_loaded(size_of, shards).items()), "item long, shard int"))
    items = keyed.join(split, ["_g1", "_g2"], "left")
    whole = items.where("coalesce(_parts, 1) = 1").withColumn("item", F.coalesce("_first", bundle))
    if any(n > 1 for *_, n in parts):  # rows of a cut group take turns among its parts
        cut = number_within(saved(items.where("_parts > 1")), "_first", order_columns, "_turn")
        whole = whole.unionByName(cut.withColumn("item", F.col("_first") + F.col("_turn") % F.col("_parts")).drop("_turn"))
    sharded = saved(whole.join(placed, "item").drop("item", "_g1", "_g2", "_first", "_parts"))
    return number_within(sharded, "shard", order_columns, "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together.

    A document's size is its UTF-8 bytes plus 8 for its length header.
    """
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), *(h.alias(n) for n, h in zip(("t1", "t2"), digest_pair(text)))
    )
    placed = assign_shards(saved(rows), 24, "size", ["t1", "t2"], ["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

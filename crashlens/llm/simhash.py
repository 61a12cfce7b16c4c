"""SimHash fingerprints and the groups of documents whose fingerprints nearly agree.

A fingerprint holds, for each of 64 bits, whether most of a text's shingle
hashes have it set. Similar texts get fingerprints that differ in few bits.

Close fingerprints are found by the pigeonhole principle: with the 64 bits cut
into three blocks more than may differ, two close fingerprints agree on at
least three whole blocks. Fingerprints are joined on every choice of three blocks, and
their distance is verified. Inside a block that many share, such as that of a large
group of near copies, pairs would grow with the square of its size. There every member
offers the values up to half the distance away; members that offer the same one are close
enough, and each is linked to the smallest of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import saved, table
from crashlens.operators.graph import connected_components

SEED = 42
SHARED_BLOCKS = 3
PAIRED_BLOCK = 50
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of one text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII blanks count
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else iter([b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def simhash_fingerprints(documents: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    """(id, fp): the signed 64-bit fingerprint of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["id", "fp"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(compute, f"id {kind}, fp long")


def block_keys(fp: str, max_bits: int) -> F.Column:
    """All ways to keep three whole blocks of the fingerprint, as (choice, kept bits)."""
    cuts = [64 * i // (max_bits + SHARED_BLOCKS) for i in range(max_bits + SHARED_BLOCKS + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    kept = [sum(c) for c in combinations(masks, SHARED_BLOCKS)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in kept]
    return F.array(*(F.struct(F.lit(i).alias("choice"), F.col(fp).bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))


def _values_around(fingerprints: DataFrame, most: int) -> DataFrame:
    """(fp, centre, away): all 64-bit values at most ``most`` bits away from each fingerprint."""
    ring = fingerprints.select("fp", F.col("fp").alias("centre"), F.lit(0).alias("away"), F.lit(-1).alias("bit"))
    found = ring
    for _ in range(most):
        further = ring.where("bit < 63").withColumn("bit", F.explode(F.sequence(F.col("bit") + 1, F.lit(63))))
        ring = further.select("fp", F.expr("centre ^ shiftleft(1L, bit)").alias("centre"), (F.col("away") + 1).alias("away"), "bit")
        found = found.unionByName(ring)
    return found.drop("bit")


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(src, dst) links that connect all distinct ``fp`` values at most ``max_bits`` apart."""
    blocks = fingerprints.select("fp", F.explode(block_keys("fp", max_bits)).alias("block"))
    sizes = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = saved(blocks.join(sizes, "block"))
    few = shared.where(F.col("n") <= PAIRED_BLOCK)
    pairs = few.select("block", F.col("fp").alias("src")).join(few.select("block", F.col("fp").alias("dst")), "block").where("src < dst").select("src", "dst")
    pairs = pairs.where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
    # For an odd distance, one of the two stands nearer to the value in the middle.
    offers = _values_around(shared.where(F.col("n") > PAIRED_BLOCK).select("fp").distinct(), (max_bits + 1) // 2)
    nearest = F.min(F.when(F.col("away") <= max_bits // 2, F.col("fp"))).alias("src")
    smallest = offers.groupBy("centre").agg(nearest, F.count(F.lit(1)).alias("n")).where("n > 1 AND src IS NOT NULL").select("centre", "src")
    links = offers.join(smallest, "centre").select("src", F.col("fp").alias("dst")).where("src <> dst")
    return pairs.unionByName(links).distinct()


def simhash_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``documents``.

    Rows are in one component when a chain of fingerprints, each at most
    ``max_bits`` bits from the next, joins them. ``component_id`` is the
    smallest id in it (NULL only if all its ids are). NULL, empty and blank texts have
    fingerprint zero and are linked like any others; a text shorter than a
    shingle is hashed whole. Repeated rows come back repeated, an empty table
    gives no rows, and other columns are not read.
    """
    rows = saved(simhash_fingerprints(documents, shingle_words, id_column, text_column))
    distinct = saved(rows.groupBy("fp").agg(F.min("id").alias("first")))
    components = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    labelled = distinct.join(components, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    firsts = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    of_fp = labelled.join(firsts, "component").select("fp", "component_id")
    return rows.join(of_fp, "fp").select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with one row of every SimHash group: that with its smallest id.

    All columns are kept. Rows that repeat the kept id stay, as ids are taken
    to be unique; rows with a NULL id stay when their whole group has none.
    """
    groups = simhash_groups(documents, shingle_words, max_bits, id_column, text_column)
    first = groups.where(F.col(id_column).eqNullSafe(F.col("component_id"))).select(F.col(id_column).alias("kept_id")).distinct()
    wrapped = documents.select(F.col(id_column).alias("row_id"), F.struct("*").alias("row"))
    return wrapped.join(first, F.col("row_id").eqNullSafe(F.col("kept_id")), "left_semi").select("row.*")


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of all documents: 3-word shingles, fingerprints within 2 bits."""
    return simhash_groups(table(spark, folder, "documents"), shingle_words=3, max_bits=2)

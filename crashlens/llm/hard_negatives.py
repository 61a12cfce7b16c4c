"""Hard negatives for contrastive training, found by vertical scans.

For an anchor's positives (the most similar rows of its label), the hard negatives are
rows of other labels that are nearly as similar. Vectors are compared by integer inner
products, so scores are exact.

Rows are packed in blocks that store one array per dimension. For an anchor, a
block's dimensions are read in descending order of the anchor's magnitudes. What
the dimensions not yet read can add to a score lies between bounds that follow from each
dimension's least and greatest value. Rows whose score can't reach the wanted
window any more leave the candidates, and the rest of their dimensions are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import saved, small_or_shuffled

BLOCK_ROWS = 10_000
CHUNK_ANCHORS = 256
BROADCAST_VALUES = 8_000_000
DIMENSIONS_AT_ONCE = 8
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def whole_vectors(vectors: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """Rows of ``floor(scale * x)``; vectors that are too short end in zeros."""
    lengths, values = vectors.value_lengths().to_numpy(zero_copy_only=False), vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), dimensions), np.int64)
    out[np.arange(dimensions) < lengths[:, None]] = np.floor(scale * values.astype(np.float64))
    return out


def within_reach(columns: np.ndarray, anchor: np.ndarray, bounds: np.ndarray, rows: np.ndarray, windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that may be among the ``k`` best scores in any window (lowest, highest), and their exact scores.

    ``bounds`` holds the least and the greatest value of each dimension in ``columns``.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(bounds[:, order] * anchor[order], axis=0)
    rest = np.concatenate([ends[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((2, 1), np.int64)], axis=1)
    scores = np.zeros(len(rows), np.int64)
    for start in range(0, len(order), DIMENSIONS_AT_ONCE):
        read = order[start : start + DIMENSIONS_AT_ONCE]
        for d in read:
            scores += columns[d].take(rows) * anchor[d]
        low, high = scores + rest[0, start + len(read)], scores + rest[1, start + len(read)]
        keep = np.zeros(len(rows), bool)
        for lowest, highest in windows:
            sure = low[(low >= lowest) & (high <= highest)]
            needed = np.partition(sure, len(sure) - k)[len(sure) - k] if len(sure) >= k else lowest
            keep |= (high >= needed) & (low <= highest)
        rows, scores = rows[keep], scores[keep]
    return rows, scores


def _blocks(rows: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``rows`` (id, label, vector) packed by the thousands, with one array of values per dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.ascontiguousarray(whole_vectors(batch.column(2), dimensions, scale).T)
            small = columns.astype(np.result_type(np.int8, *map(np.min_scalar_type, (columns.min(initial=0), columns.max(initial=0)))))
            kind = small.dtype.str if small.dtype.kind == "i" else "<i8"
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False).astype("<i8").tobytes() for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (ids, labels, kind, columns.astype(kind).tobytes())], ["ids", "labels", "kind", "columns"])

    parts = max(1, -(-rows.count() // BLOCK_ROWS))
    return saved(rows.repartition(parts).mapInArrow(pack, "ids binary, labels binary, kind string, columns binary"))


def _best(blocks: DataFrame, anchors: DataFrame, dimensions: int, scale: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows in each window of each anchor, as FOUND with a ``rank``.

    ``anchors``: id, label, vector, and windows (positive_id, positive_score, lowest, highest).
    """
    chunks = max(1, -(-anchors.count() // CHUNK_ANCHORS))
    chunk = F.pmod(F.xxhash64("id"), F.lit(chunks))
    packed = saved(anchors.groupBy(chunk.alias("chunk")).agg(F.collect_list(F.struct("id", "label", "vector", "windows")).alias("anchors")).drop("chunk"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                ids, labels = (np.frombuffer(batch.column(i)[pair].as_py(), "<i8") for i in (0, 1))
                columns = np.frombuffer(batch.column(3)[pair].as_buffer(), batch.column(2)[pair].as_py()).reshape(dimensions, len(ids))
                columns_range = np.stack([columns.min(axis=1), columns.max(axis=1)]).astype(np.int64)
                some = batch.column(4)[pair].values
                found = [[] for _ in range(5)]
                vectors = whole_vectors(some.field("vector"), dimensions, scale)
                for anchor, label, vector, windows in zip(some.field("id").to_pylist(), some.field("label").to_pylist(), vectors, some.field("windows").to_pylist()):
                    candidates = np.flatnonzero(((labels == label) == same_label) & (ids != anchor))
                    limits = np.array([(w["lowest"], w["highest"]) for w in windows], np.int64).reshape(-1, 2)
                    rows, scores = within_reach(columns, vector, columns_range, candidates, limits, k)
                    for window in windows:
                        inside = np.flatnonzero((scores >= window["lowest"]) & (scores <= window["highest"]))
                        best = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:k]]
                        values = (anchor, window["positive_id"], window["positive_score"])
                        for column, value in zip(found, [*([v] * len(best) for v in values), ids[rows[best]].tolist(), scores[best].tolist()]):
                            column += value
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["anchor_id", "positive_id", "positive_score", "id", "score"])

    # Every anchor meets every row, but block by block: a joined row is a whole block with a chunk of anchors.
    pairs = blocks.crossJoin(small_or_shuffled(packed, f"size(anchors) * {dimensions}", BROADCAST_VALUES))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return pairs.mapInArrow(scan, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor``.

    Scores are inner products of ``floor(scale * x)``. An anchor's positives are
    the ``positives`` best other rows of its label. For each of them, the negatives are
    the best rows of other labels that score at least ``least_percent`` percent of it, and no
    more than it. Ties go by the smaller id.

    Rows with a NULL or non-finite component, vector, label or id take no part, and of rows
    with equal ids the smallest by label and vector stands for all. Too short vectors
    end in zeros. Anchors without positives, and positives without negatives, have no
    rows; neither has an empty table. Ids and labels are integers. Other columns are not read.
    """
    columns = [F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label_column}`").cast("long").alias("label"), F.col(f"`{vector_column}`").alias("vector"), is_anchor.alias("is_anchor")]
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = rows.select(*columns).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    single = saved(valid.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"))
    dimensions = single.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = _blocks(single.select("id", "label", "vector"), dimensions, scale)
    anchors = single.where("is_anchor").drop("is_anchor")

    def window(positive: Column, score: Column, lowest: Column, highest: Column) -> Column:
        return F.struct(positive.cast("long").alias("positive_id"), score.cast("long").alias("positive_score"), lowest.cast("long").alias("lowest"), highest.cast("long").alias("highest"))

    everything = F.array(window(F.lit(None), F.lit(None), F.lit(int(LEAST)), F.lit(int(MOST))))
    alike = _best(blocks, anchors.withColumn("windows", everything), dimensions, scale, True, positives)
    lowest = F.expr(f"(score * {least_percent} + pmod(-score * {least_percent}, 100)) div 100")  # rounded up
    near = alike.groupBy("anchor_id").agg(F.collect_list(window(F.col("id"), F.col("score"), lowest, F.col("score"))).alias("windows"))
    wanted = saved(anchors.join(near, anchors["id"] == near["anchor_id"]).drop("anchor_id"))
    found = _best(blocks, wanted, dimensions, scale, False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

"""Helpers shared by the corpus operators: table reading, saved steps, gapless numbering."""

from __future__ import annotations

import functools
import os

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.session import ensure_checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def digest_pair(*columns: Column) -> list[Column]:
    """Two independent 64-bit hashes, together a 128-bit key for the values of ``columns``."""
    return [F.xxhash64(F.lit(seed), *columns) for seed in (0, 1)]


def number_within(df: DataFrame, group: str, order: list[str], out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... without gaps inside every value of ``group``.

    A group may hold most of the rows, so no task numbers a whole one. Rows are
    spread over buckets by a hash of ``order``, numbered inside their bucket,
    and moved up by the number of rows in the group's earlier buckets. ``df``
    is read twice, so pass saved rows. ``group`` must not hold NULLs.
    """
    buckets = shuffle_partitions(df.sparkSession)
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy(group, "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    numbered = bucketed.withColumn("_inside", F.row_number().over(inside) - 1)
    return (
        numbered.join(offsets, [group, "_bucket"])
        .withColumn(out, F.col("_before") + F.col("_inside"))
        .drop("_bucket", "_before", "_inside")
    )


class WordCache(dict):
    """Results of ``compute`` by word, in bounded memory: long words are computed again, and a full cache starts afresh."""

    def __init__(self, compute: Callable, words: int = 1 << 18, longest: int = 64):
        super().__init__()
        self.compute, self.words, self.longest = compute, words, longest

    def __missing__(self, word: str):
        found = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.words:
                self.clear()
            self[word] = found
        return found


@functools.lru_cache(maxsize=4)
def hugging_face_tokenizer(definition: str):
    """The ``tokenizers`` object for a tokenizer's JSON text, built once per worker."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def small_or_shuffled(df: DataFrame, weight: str = "1", most: int = 500_000) -> DataFrame:
    """``df``, which must be saved, marked for broadcast while its rows' summed ``weight`` is small."""
    return F.broadcast(df) if (df.agg(F.sum(F.expr(weight))).first()[0] or 0) <= most else df

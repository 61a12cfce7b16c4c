"""Approximate summaries and samples that keep the shuffle small however large the input."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(c: str | Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(c, rsd=rsd)


def row_uniform(df: DataFrame, seed: int) -> Column:
    """A pseudo-random number in [0, 1) per row, fixed by the row's place in its file.

    For file scans the number hashes the seed with the file name and the row's
    index in that file, so it does not depend on how the scan is split into
    partitions, and repeated copies of a row draw independently. Other
    DataFrames fall back to Spark's seeded ``rand``.
    """
    try:
        df.select("_metadata.file_name", "_metadata.row_index").schema
    except AnalysisException:
        return F.rand(seed)
    bits = F.pmod(
        F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")), F.lit(1 << 53)
    )
    return bits.cast("double") / float(1 << 53)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Applied to the scan, this is a stratified sample with the same fraction in
    every stratum: each stratum of ``n`` rows yields Binomial(n, fraction)
    rows. It needs no shuffle, and the same files with the same seed give the
    same rows.
    """
    return df.where(row_uniform(df, seed) < F.lit(fraction))

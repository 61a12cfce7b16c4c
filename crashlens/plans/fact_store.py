"""The vehicle fact table kept up to date over deliveries, without computing unchanged crashes again.

A delivery is the whole set of extracts at one time. For each, the store gets the facts of
the crashes that are new or changed, and an index that says for every crash in
which delivery its facts lie. Nothing stored is ever altered: the index is
written last, so a refresh that stopped leaves the earlier table in force, and
running it again replaces its own files only.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.facts import conflicting_unit_rows, unit_facts
from crashlens.session import ensure_checkpoint_dir
from crashlens.sources.sinks import complete_folders


def crash_digests(*tables: DataFrame) -> DataFrame:
    """(crash_id, digest): equal for equal sets of distinct rows in all ``tables``, in whatever order and number."""

    def hashed(number: int, table: DataFrame) -> DataFrame:
        columns = [F.col(c) for c in sorted(table.columns)]
        absent = F.array(*(c.isNull() for c in columns))  # hashes skip NULLs, so their places count too
        return table.select("crash_id", *(F.xxhash64(F.lit(seed), F.lit(number), absent, *columns).alias(f"h{seed}") for seed in (0, 1)))

    rows = reduce(DataFrame.unionByName, (hashed(i, t) for i, t in enumerate(tables))).distinct()
    return rows.groupBy("crash_id").agg(F.struct(F.bit_xor("h0").alias("h0"), F.bit_xor("h1").alias("h1"), F.count("*").alias("rows")).alias("digest"))


@dataclass
class UnitFactStore:
    """Unit facts and conflicting unit rows of successive deliveries below ``path``."""

    spark: SparkSession
    path: str

    def deliveries(self) -> list[int]:
        """Numbers of the deliveries that were stored to the end."""
        return sorted(int(folder.split("=")[-1]) for folder in complete_folders(self.spark, f"{self.path}/index/delivery=*"))

    def _index(self, delivery: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/index/delivery={delivery}")

    def _compared(self, digests: DataFrame, delivery: int) -> DataFrame:
        """The index of ``delivery``: each of its crashes with what became of it and where its facts lie."""
        earlier = [n for n in self.deliveries() if n < delivery]
        if not earlier:
            return digests.select("*", F.lit("new").alias("change"), F.lit(delivery).alias("stored_in"))
        before = self._index(earlier[-1]).select("crash_id", F.col("digest").alias("old"), F.col("stored_in").alias("old_place"))
        change = F.when(F.col("old").isNull(), "new").when(F.col("old") != F.col("digest"), "changed").otherwise("same")
        compared = digests.join(before, "crash_id", "left").withColumn("change", change)
        place = F.when(F.col("change") == "same", F.col("old_place")).otherwise(F.lit(delivery))
        return compared.select("crash_id", "digest", "change", place.alias("stored_in"))

    def refresh(self, units: DataFrame, persons: DataFrame, reports: DataFrame, delivery: int) -> None:
        """Bring the store to ``delivery``, whose number is greater than those before it.

        Only new and changed crashes are computed and written; withdrawn ones are
        no longer in the index. A delivery refreshed again gives the same tables.
        """
        ensure_checkpoint_dir(self.spark)
        index = self._compared(crash_digests(units, persons, reports), delivery).checkpoint()
        differing = index.where("change <> 'same'").select("crash_id")
        some_units, some_persons, some_reports = (t.join(differing, "crash_id", "left_semi") for t in (units, persons, reports))
        for name, rows in (("facts", unit_facts(some_units, some_persons, some_reports)), ("conflicts", conflicting_unit_rows(units, some_units).distinct()), ("index", index)):
            rows.write.mode("overwrite").parquet(f"{self.path}/{name}/delivery={delivery}")

    def _current(self, name: str, delivery: int | None) -> DataFrame:
        number = self.deliveries()[-1] if delivery is None else delivery
        index = self._index(number).select("crash_id", F.col("stored_in").alias("delivery"), "change")
        return self.spark.read.parquet(f"{self.path}/{name}").join(index, ["crash_id", "delivery"]).drop("delivery")

    def facts(self, delivery: int | None = None) -> DataFrame:
        """The fact table as of ``delivery`` (the latest by default), with each crash's ``change``: new, changed or same."""
        return self._current("facts", delivery)

    def conflicts(self, delivery: int | None = None) -> DataFrame:
        """The distinct unit rows that the fact table leaves out, as those of their unit disagree."""
        return self._current("conflicts", delivery)

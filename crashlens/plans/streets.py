"""Street-level safety queries: the high-injury network, expected and secondary crashes, names that mean one street."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.ranking import measure_order, with_place
from crashlens.plans.reports import _LATEST_CTE, latest_reports
from crashlens.session import ensure_checkpoint_dir

STREET = ["cnty_nm", "rpt_street_nm"]
SEVERE = ("K - FATAL INJURY", "A - SUSPECTED SERIOUS INJURY")
PLACES_PER_BLOCK = 100_000
SECONDARY_HOURS = 2


def _on_known_street(reports: DataFrame) -> DataFrame:
    known = [F.col(c).isNotNull() & (F.col(c) != "NA") for c in STREET]
    return reports.where(known[0] & known[1])


HIGH_INJURY_STREETS_SQL = f"""
WITH {_LATEST_CTE},
streets AS (
  SELECT cnty_nm, rpt_street_nm, count(*) AS severe_crashes FROM latest
  WHERE crash_sev_id IN ('K - FATAL INJURY', 'A - SUSPECTED SERIOUS INJURY') AND cnty_nm <> 'NA' AND rpt_street_nm <> 'NA'
  GROUP BY ALL),
ranked AS (
  SELECT row_number() OVER o AS place, *, sum(severe_crashes) OVER o AS running, sum(severe_crashes) OVER () AS total
  FROM streets WINDOW o AS (ORDER BY severe_crashes DESC, cnty_nm, rpt_street_nm ROWS UNBOUNDED PRECEDING))
SELECT place, cnty_nm, rpt_street_nm, severe_crashes, running / total AS cumulative_share
FROM ranked WHERE 2 * (running - severe_crashes) < total
"""


def high_injury_streets(reports: DataFrame) -> DataFrame:
    """The fewest streets that together hold half of all fatal and serious-injury crashes.

    The running total is taken inside blocks of places and moved up by the
    totals of the earlier blocks, so no task sees the whole ranking.
    """
    severe = _on_known_street(latest_reports(reports, "crash_sev_id", *STREET)).where(F.col("crash_sev_id").isin(*SEVERE))
    streets = severe.groupBy(*STREET).agg(F.count("*").alias("severe_crashes"))
    ranked = with_place(streets, measure_order(["severe_crashes"], STREET)).withColumn(
        "_block", F.floor((F.col("place") - 1) / PLACES_PER_BLOCK)
    )
    so_far = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = ranked.groupBy("_block").agg(F.sum("severe_crashes").alias("_sum"))
    blocks = blocks.select(
        "_block", (F.sum("_sum").over(so_far) - F.col("_sum")).alias("_before"), F.sum("_sum").over(everything).alias("_total")
    )
    inside = Window.partitionBy("_block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    running = ranked.withColumn("_inside", F.sum("severe_crashes").over(inside)).join(blocks, "_block")
    running = running.withColumn("_running", F.col("_before") + F.col("_inside"))
    return running.where(2 * (F.col("_running") - F.col("severe_crashes")) < F.col("_total")).select(
        F.col("place").cast("long").alias("place"), *STREET, "severe_crashes", (F.col("_running") / F.col("_total")).alias("cumulative_share")
    )


class SevereCrashModel(NamedTuple):
    """Severe crashes of a street: mean exp(``level``) * crashes ** ``power``, variance mean + ``spread`` * mean ** 2."""

    level: float
    power: float
    spread: float

    def mean(self, crashes: Column) -> Column:
        return F.exp(F.lit(self.level) + F.lit(self.power) * F.log(crashes))

    def expected(self, crashes: Column, severe: Column) -> Column:
        """The mean drawn towards what the street has seen, the more the wider streets spread."""
        mean = self.mean(crashes)
        return mean * (1 + self.spread * severe) / (1 + self.spread * mean)


def _likelihood_sums(model: SevereCrashModel) -> dict[str, Column]:
    """Sums over all streets that give the next step towards the greatest likelihood.

    ``g`` is the slope by the logarithm of the mean and ``h`` its weight; ``k0`` and
    ``k1`` are the slopes by the spread at the model's spread and a little above it.
    """
    mean, x, y, n = model.mean(F.col("crashes")), F.log("crashes"), F.col("severe_crashes"), F.col("streets")
    over = 1 + model.spread * mean
    g, h = n * (y - mean) / over, n * mean * (1 + model.spread * y) / (over * over)
    sums = {"g": g, "gx": g * x, "h": h, "hx": h * x, "hxx": h * x * x}
    for name, k in (("k0", model.spread), ("k1", _a_little_more(model.spread))):
        z = k * mean
        series = sum((-1) ** i * (i + 1) / (i + 2) * F.pow(z, F.lit(i)) for i in range(8))
        curve = F.when(z < 0.01, series).otherwise((F.log1p(z) - z / (1 + z)) / (z * z))
        sums[name] = n * (mean * mean * curve - mean * y / (1 + z))
        sums[f"{name}_below"] = n * F.col("below") / (1 + k * F.col("below"))
    return {name: F.coalesce(F.sum(value), F.lit(0.0)).alias(name) for name, value in sums.items()}


def _a_little_more(spread: float) -> float:
    return spread + 1e-5 * max(spread, 1e-3)


def fit_severe_crashes(streets: DataFrame, most_steps: int = 100) -> SevereCrashModel:
    """The negative binomial model of greatest likelihood for ``streets`` (crashes, severe_crashes).

    Newton steps, each from one distributed sum. Streets with equal counts are
    taken together first. Without any severe crash the mean is 0, the limit of the fit.
    """
    ensure_checkpoint_dir(streets.sparkSession)
    alike = streets.groupBy("crashes", "severe_crashes").agg(F.count("*").alias("streets")).checkpoint()
    # The likelihood has one term for every whole number below a street's severe crashes.
    below = alike.where("severe_crashes > 1").select("streets", F.explode(F.sequence(F.lit(1), F.col("severe_crashes") - 1)).alias("below"))
    terms = alike.unionByName(below.groupBy("below").agg(F.sum("streets").alias("streets")), allowMissingColumns=True).coalesce(8).checkpoint()
    total = alike.agg(F.sum(F.col("streets") * F.col("severe_crashes")).alias("severe"), F.sum(F.col("streets") * F.col("crashes")).alias("crashes")).first()
    if not total.severe:
        return SevereCrashModel(float("-inf"), 0.0, 0.0)
    model = SevereCrashModel(float(np.log(total.severe / total.crashes)), 1.0, 0.1)
    for _ in range(most_steps):
        s = terms.agg(*_likelihood_sums(model).values()).first()
        slope = np.array([s.g, s.gx])
        step = np.linalg.lstsq(np.array([[s.h, s.hx], [s.hx, s.hxx]]), slope, rcond=1e-12)[0]
        k0, k1 = s.k0 + s.k0_below, s.k1 + s.k1_below
        bend = (k1 - k0) / (_a_little_more(model.spread) - model.spread)
        wanted = model.spread - k0 / bend if bend < 0 else model.spread * (3 if k0 > 0 else 0.3)
        spread = min(max(wanted, model.spread / 10 if model.spread > 1e-9 else 0.0), 10 * model.spread + 0.1)
        left = float(slope @ step) + abs(k0 * (spread - model.spread))
        step *= min(1.0, 2.0 / max(np.abs(step).max(), 1e-300))
        model = SevereCrashModel(model.level + float(step[0]), model.power + float(step[1]), spread)
        if left < 1e-15:
            break
    return model


def street_expected_severe_crashes(reports: DataFrame) -> DataFrame:
    """Streets ranked by the severe crashes to expect there.

    A short street with two severe crashes had bad luck more often than it is
    dangerous. So each street's count is drawn towards the mean of streets with
    as many crashes (empirical Bayes).
    """
    severe = F.coalesce(F.col("crash_sev_id").isin(*SEVERE), F.lit(False)).cast("long")
    crashes = _on_known_street(latest_reports(reports, "crash_sev_id", *STREET))
    ensure_checkpoint_dir(reports.sparkSession)
    streets = crashes.groupBy(*STREET).agg(F.count("*").alias("crashes"), F.sum(severe).alias("severe_crashes")).checkpoint()
    model = fit_severe_crashes(streets)
    judged = streets.withColumn("predicted_severe", model.mean(F.col("crashes"))).withColumn("expected_severe", model.expected(F.col("crashes"), F.col("severe_crashes")))
    return with_place(judged, measure_order(["expected_severe"], STREET)).select(F.col("place").cast("long").alias("place"), *judged.columns)


SECONDARY_CRASHES_SQL = f"""
WITH {_LATEST_CTE},
c AS (SELECT crash_id, crash_ts, cnty_nm, rpt_street_nm FROM latest
      WHERE crash_ts IS NOT NULL AND cnty_nm <> 'NA' AND rpt_street_nm <> 'NA')
SELECT b.crash_id, b.crash_ts, a.crash_id AS prior_crash_id, a.crash_ts AS prior_crash_ts
FROM c b JOIN c a ON a.cnty_nm = b.cnty_nm AND a.rpt_street_nm = b.rpt_street_nm
 AND epoch_us(b.crash_ts) - epoch_us(a.crash_ts) BETWEEN 1 AND 7200000000
QUALIFY row_number() OVER (PARTITION BY b.crash_id ORDER BY a.crash_ts DESC, a.crash_id) = 1
"""


def secondary_crashes(reports: DataFrame, hours: int = SECONDARY_HOURS) -> DataFrame:
    """Crashes within ``hours`` after another on the same street, each with the latest crash before it.

    The crash before is found at the previous instant with a crash on the
    street. Instants are compared within slots of ``hours`` and the slot
    before, so a street with very many crashes is not one task's work.
    """
    width = hours * 3_600_000_000
    crashes = _on_known_street(latest_reports(reports, "crash_ts", *STREET)).where(F.col("crash_ts").isNotNull())
    micros = F.unix_micros("crash_ts")
    own = micros - F.pmod(micros, F.lit(width))
    instants = crashes.groupBy(*STREET, "crash_ts").agg(F.min("crash_id").alias("first"))
    slots = instants.withColumn("own", own).withColumn("slot", F.explode(F.array("own", F.col("own") + width)))
    earlier = F.lag(F.struct("crash_ts", "first")).over(Window.partitionBy(*STREET, "slot").orderBy("crash_ts"))
    followed = (
        slots.withColumn("prior", earlier)
        .where((F.col("slot") == F.col("own")) & (micros - F.unix_micros("prior.crash_ts") <= width))
        .select(*STREET, "crash_ts", F.col("prior.first").alias("prior_crash_id"), F.col("prior.crash_ts").alias("prior_crash_ts"))
    )
    return crashes.join(followed, [*STREET, "crash_ts"]).select("crash_id", "crash_ts", "prior_crash_id", "prior_crash_ts")


SIMILAR_STREET_NAMES_SQL = """
WITH n AS (SELECT cnty_nm, rpt_street_nm AS street, count(DISTINCT crash_id) AS crashes, upper(rpt_street_nm) AS name
           FROM crash_reports WHERE cnty_nm <> 'NA' AND rpt_street_nm <> 'NA' GROUP BY ALL),
p AS (SELECT cnty_nm, street, crashes, list_distinct([name[i : i + 2] FOR i IN range(1, length(name) - 1)]) AS parts FROM n WHERE length(name) > 2)
SELECT a.cnty_nm, a.street AS street_a, b.street AS street_b,
       len(list_intersect(a.parts, b.parts)) / len(list_distinct(a.parts || b.parts)) AS similarity, a.crashes AS crashes_a, b.crashes AS crashes_b
FROM p a JOIN p b ON a.cnty_nm = b.cnty_nm AND a.street < b.street
WHERE 10 * len(list_intersect(a.parts, b.parts)) >= 7 * len(list_distinct(a.parts || b.parts))
"""


def similar_street_names(reports: DataFrame, percent: int = 70) -> DataFrame:
    """Pairs of a county's street names that have at least ``percent`` percent of their parts in common.

    Parts are the sequences of three characters, whatever their case. Two names that
    similar share at least one of their rarest parts, so names are joined on
    those only (prefix filtering); a part that many names have, such as that of
    a common word, makes no pairs.
    """
    ensure_checkpoint_dir(reports.sparkSession)
    names = _on_known_street(reports).groupBy(*STREET).agg(F.count_distinct("crash_id").alias("crashes"))
    upper = F.upper("rpt_street_nm")
    starts = F.sequence(F.lit(1), F.char_length(upper) - 2)
    parts = F.array_distinct(F.transform(starts, lambda i: F.substring(upper, i, F.lit(3))))
    named = names.where(F.char_length(upper) > 2).select(F.col("cnty_nm").alias("county"), F.struct(F.col("rpt_street_nm").alias("street"), "crashes", parts.alias("parts")).alias("name")).checkpoint()
    single = named.select("county", "name", F.explode("name.parts").alias("part"))
    frequency = single.groupBy("county", "part").agg(F.count("*").alias("names"))
    rarest = F.array_sort(F.collect_list(F.struct("names", "part")))
    ordered = single.join(frequency, ["county", "part"]).groupBy("county", "name").agg(rarest.alias("rarest"))
    size = F.size("rarest")
    needed = size - F.ceil(size * percent / 100 - 1e-9).cast("int") + 1
    keyed = ordered.select("county", "name", F.explode(F.slice("rarest", F.lit(1), needed)["part"]).alias("part"))
    other = keyed.withColumnRenamed("name", "other")
    pairs = keyed.join(other, ["county", "part"]).where("name.street < other.street").where(
        F.least(F.size("name.parts"), F.size("other.parts")) * 100 >= F.greatest(F.size("name.parts"), F.size("other.parts")) * percent
    )
    shared = F.size(F.array_intersect("name.parts", "other.parts"))
    either = F.size("name.parts") + F.size("other.parts") - shared
    alike = pairs.select("county", "name", "other", shared.alias("shared"), either.alias("either")).where(F.col("shared") * 100 >= F.col("either") * percent)
    return alike.distinct().select(
        F.col("county").alias("cnty_nm"), F.col("name.street").alias("street_a"), F.col("other.street").alias("street_b"),
        (F.col("shared") / F.col("either")).alias("similarity"), F.col("name.crashes").alias("crashes_a"), F.col("other.crashes").alias("crashes_b"),
    )

"""Injury risk from vehicles' event recorders, for automatic emergency calls."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.plans.models import is_holdout
from crashlens.session import ensure_checkpoint_dir

MAX_SPEED_CHANGE = 200
# Changes of speed, in km/h, at which the risk may start to rise faster or slower.
SPEED_KNOTS = (0, 15, 30, 50, 80)
READOUT = ["speed", "belt", "rollover"]


def recorder_examples(recorders: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per recorded unit whose driver has exactly one known injury severity; label 1 if injured.

    Of several readouts of a unit the hardest impact counts, a belt that any of
    them found open, and a rollover that any of them found.
    """
    severity = F.col("prsn_injry_sev_id")
    known = F.when(~severity.isin("UNKNOWN", "NA"), severity)
    drivers = (
        persons.where("prsn_nbr = 1")
        .groupBy(*S.UNIT_KEY)
        .agg(F.min(known).alias("severity"), F.max(known).alias("_highest"))
        .where("severity = _highest")
        .select(*S.UNIT_KEY, (F.col("severity") != S.NOT_INJURED).cast("double").alias("label"))
    )
    speed = F.greatest(F.lit(0), F.least(F.max("speed_change_kmh"), F.lit(MAX_SPEED_CHANGE)))
    readouts = recorders.groupBy(*S.UNIT_KEY).agg(
        F.when(F.max("speed_change_kmh").isNotNull(), speed).alias("speed"),
        F.min("belt_fastened_fl").alias("belt"),
        F.max("rollover_fl").alias("rollover"),
    )
    return readouts.join(drivers, list(S.UNIT_KEY))


def _with_features(df: DataFrame) -> DataFrame:
    """``df`` with a vector of the speed above each knot and flags for values and for their absence."""
    flags = {
        "no_speed": F.col("speed").isNull(),
        "belt_open": F.col("belt").eqNullSafe("N"),
        "no_belt": F.col("belt").isNull(),
        "rolled": F.col("rollover").eqNullSafe("Y"),
        "no_rollover": F.col("rollover").isNull(),
    }
    above = {f"above_{k}": F.greatest(F.coalesce("speed", F.lit(0)) - k, F.lit(0)) / 10 for k in SPEED_KNOTS}
    columns = {f"_{name}": c.cast("double") for name, c in (flags | above).items()}
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df.withColumns(columns)).drop(*columns)


def recorder_injury_alerts(recorders: DataFrame, persons: DataFrame) -> DataFrame:
    """Probability that the driver is injured, for the recorded units of held-out crashes.

    A logistic regression learns from counts per distinct readout instead of
    single units. Its loss is the same, while each of its passes reads at most a
    few thousand rows, however many crashes there are. Without both injured and
    unhurt drivers to learn from, all units get the same smoothed share.
    """
    ensure_checkpoint_dir(recorders.sparkSession)
    examples = recorder_examples(recorders, persons)
    held = examples.where(is_holdout())
    counts = examples.where(~is_holdout()).groupBy(*READOUT, "label").agg(F.count("*").cast("double").alias("weight")).checkpoint()
    injured, total = counts.agg(F.sum(F.col("label") * F.col("weight")), F.sum("weight")).first()
    if not injured or injured == total:
        return held.select(*S.UNIT_KEY, F.lit(((injured or 0) + 1) / ((total or 0) + 2)).alias("p_injured"))
    model = LogisticRegression(weightCol="weight", regParam=0.0005, maxIter=200).fit(_with_features(counts))
    return model.transform(_with_features(held)).select(*S.UNIT_KEY, vector_to_array("probability")[1].alias("p_injured"))

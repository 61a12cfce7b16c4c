"""Predictive models trained with Spark ML on features built from the extracts.

Every model follows the same plan: build one example row per entity with
grouped aggregations (partial in every task, so a crash with many rows adds
one row per task to the shuffle), split by crash id (crashes with
``crash_id % 5 <> 0`` train, the rest are held out and scored), and fit a
regularised logistic regression, whose training is a distributed tree
aggregation.

Categorical attributes are carried as 64-bit hashes of their text and turned
into features with the hashing trick (``FeatureHasher``): the aggregations
stay hash-based, no vocabulary is fitted or held on the driver, and the
feature vector has a fixed size however many distinct labels the data has.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.functions import labels as L
from crashlens.plans.reports import latest_reports
from crashlens.session import ensure_checkpoint_dir, spread_for_iterations

HOLDOUT_MODULUS = 5


def is_holdout(crash_id: str = "crash_id") -> Column:
    return F.pmod(F.col(crash_id), F.lit(HOLDOUT_MODULUS)) == 0


NUM_FEATURES = 1 << 14


def _pipeline(categorical: list[str], numeric: list[str], label: str, **lr: object) -> Pipeline:
    stages = [
        FeatureHasher(
            inputCols=categorical + numeric,
            categoricalCols=categorical,
            numFeatures=NUM_FEATURES,
            outputCol="_features",
        ),
        LogisticRegression(featuresCol="_features", labelCol=label, **lr),
    ]
    return Pipeline(stages=stages)


def _code(c: str | Column) -> Column:
    """64-bit hash of a categorical value; NULL hashes to a value of its own."""
    return F.xxhash64(F.col(c) if isinstance(c, str) else c)


def _numeric(cols: list[str]) -> list[Column]:
    """Numeric features as doubles with NULL mapped to -1 (an out-of-range value)."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in cols]


def is_validation(crash_id: str = "crash_id") -> Column:
    """A tenth of the training crashes, chosen by hash, for picking the blend weight."""
    return F.pmod(F.xxhash64(F.col(crash_id)), F.lit(10)) == 0


BLEND_WEIGHTS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def _log_loss(p: Column, y: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def _materialised(examples: DataFrame) -> DataFrame:
    """Write the examples once to the checkpoint folder; the fits then read that copy.

    Each example set is scanned several times (probe fit, validation, full fit,
    scoring); a reliable checkpoint also cuts the lineage, so a lost executor
    re-reads the saved examples instead of recomputing the aggregations.
    """
    ensure_checkpoint_dir(examples.sparkSession)
    return spread_for_iterations(examples).checkpoint(eager=True)


def _one_standard_error_choice(losses: list, spreads: list, n: int) -> float:
    """Smallest blend weight whose loss is within one standard error of the best.

    Weight 0 is the base rate alone, the simplest model; a larger weight is
    taken only when the validation data show a clear gain.
    """
    scored = [(m, sd, w) for m, sd, w in zip(losses, spreads, BLEND_WEIGHTS) if m is not None]
    if not scored or not n:
        return 0.0
    best, spread, _ = min(scored)
    limit = best + (spread or 0.0) / max(n, 1) ** 0.5
    return min(w for m, _, w in scored if m <= limit)


def _fit_and_score(
    examples: DataFrame, key: list[str], categorical: list[str], numeric: list[str], out: str
) -> DataFrame:
    """Fit on training crashes, shrink towards the base rate, score the holdout.

    The shrinkage weight ``w`` in ``w * model + (1 - w) * base_rate`` is the
    one with the lowest log loss on a validation tenth of the training
    crashes. When the attributes carry no signal the weight goes to 0 and the
    scores fall back to the base rate, which is never worse than guessing it.
    """
    examples = _materialised(examples)
    train = examples.where(~is_holdout())
    held = examples.where(is_holdout())
    base_rate = train.agg(F.avg("label")).first()[0]
    if base_rate is None:
        # No training examples: nothing to learn from, score every holdout row neutrally.
        return held.select(*key, F.lit(0.5).alias(out))
    fit_part = train.where(~is_validation())
    check_part = train.where(is_validation())
    rate = fit_part.agg(F.avg("label")).first()[0]
    if rate is None or check_part.isEmpty() or rate in (0.0, 1.0):
        # Too little or one-sided training data to compare a model with the base rate.
        return held.select(*key, F.lit(float(base_rate)).alias(out))
    lr = {"maxIter": 100, "regParam": 0.01, "elasticNetParam": 0.0}
    probe = _pipeline(categorical, numeric, "label", **lr).fit(fit_part)
    checked = probe.transform(check_part).select("label", vector_to_array("probability")[1].alias("_p"))
    losses = checked.agg(
        F.count("*").alias("n"),
        *[
            F.avg(_log_loss(F.lit(w) * F.col("_p") + F.lit((1 - w) * rate), F.col("label"))).alias(f"m{i}")
            for i, w in enumerate(BLEND_WEIGHTS)
        ],
        *[
            F.stddev(_log_loss(F.lit(w) * F.col("_p") + F.lit((1 - w) * rate), F.col("label"))).alias(f"s{i}")
            for i, w in enumerate(BLEND_WEIGHTS)
        ],
    ).first()
    weight = _one_standard_error_choice(
        [losses[f"m{i}"] for i in range(len(BLEND_WEIGHTS))],
        [losses[f"s{i}"] for i in range(len(BLEND_WEIGHTS))],
        losses["n"],
    )
    if weight == 0.0:
        # The model adds nothing over the base rate, so it is not refitted.
        return held.select(*key, F.lit(float(base_rate)).alias(out))
    model = _pipeline(categorical, numeric, "label", **lr).fit(train)
    scored = model.transform(held)
    blended = F.lit(weight) * vector_to_array("probability")[1] + F.lit((1 - weight) * base_rate)
    return scored.select(*key, blended.alias(out))


# ------------------------------------------------------------ fatality
PERSON_CATEGORICAL = [
    "prsn_type_id",
    "prsn_ethnicity_id",
    "prsn_gndr_id",
    "prsn_airbag_id",
    "drvr_lic_type_id",
    "drvr_lic_state_id",
]
UNIT_CATEGORICAL = ["unit_desc_id", "veh_body_styl_id", "veh_hnr_fl", "contrib_factr_1_id", "veh_dmag_scl_1_id"]
UNIT_NUMERIC = ["unit_death_cnt", "unit_tot_injry_cnt", "unit_incap_injry_cnt", "unit_rows"]


def fatality_examples(persons: DataFrame, units: DataFrame) -> DataFrame:
    """One row per person whose known severities agree; label 1 when that severity is KILLED."""
    sev = F.col("prsn_injry_sev_id")
    known = F.when(sev.isNotNull() & ~sev.isin("UNKNOWN", "NA"), sev)
    people = persons.groupBy(*S.PERSON_KEY).agg(
        F.min(F.when(known.isNotNull(), _code(known))).alias("_lo"),
        F.max(F.when(known.isNotNull(), _code(known))).alias("_hi"),
        F.max((known == S.INJURY_KILLED).cast("int")).alias("_killed"),
        F.max("prsn_age").alias("prsn_age"),
        *[F.max(_code(c)).alias(c) for c in PERSON_CATEGORICAL],
    )
    labelled = people.where(F.col("_hi").isNotNull() & (F.col("_lo") == F.col("_hi"))).withColumn(
        "label", F.col("_killed").cast("double")
    )
    vehicles = units.groupBy(*S.UNIT_KEY).agg(
        F.max("death_cnt").alias("unit_death_cnt"),
        F.max("tot_injry_cnt").alias("unit_tot_injry_cnt"),
        F.max("incap_injry_cnt").alias("unit_incap_injry_cnt"),
        F.count("*").alias("unit_rows"),
        *[F.max(_code(c)).alias(c) for c in UNIT_CATEGORICAL],
    )
    joined = labelled.join(vehicles, list(S.UNIT_KEY), "left")
    return joined.select(
        *S.PERSON_KEY,
        "label",
        *[F.coalesce(F.col(c), _code(F.lit(None).cast("string"))).alias(c) for c in PERSON_CATEGORICAL + UNIT_CATEGORICAL],
        *_numeric(["prsn_age", *UNIT_NUMERIC]),
    )


def fatality_risk_model(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Probability that a held-out person was killed, from person and own-unit attributes."""
    examples = fatality_examples(persons, units)
    return _fit_and_score(
        examples,
        list(S.PERSON_KEY),
        PERSON_CATEGORICAL + UNIT_CATEGORICAL,
        ["prsn_age", *UNIT_NUMERIC],
        "p_killed",
    )


# ------------------------------------------------------------ hit and run
HNR_CATEGORICAL = [
    "unit_desc_id",
    "veh_parked_fl",
    "veh_lic_state_id",
    "veh_color_id",
    "veh_make_id",
    "veh_body_styl_id",
    "fin_resp_type_id",
    "veh_dmag_area_1_id",
    "veh_dmag_scl_1_id",
    "force_dir_1_id",
    "veh_inventoried_fl",
    "contrib_factr_1_id",
    "contrib_factr_2_id",
    "contrib_factr_p1_id",
    "veh_trvl_dir_id",
    "first_harm_evt_inv_id",
    "emer_respndr_fl",
]
HNR_NUMERIC = [*S.COUNTERS, "unit_rows", "has_valid_vin", "has_transport"]


def hit_and_run_examples(units: DataFrame) -> DataFrame:
    """One row per unit whose non-NULL hit-and-run flags are all 'Y' or all 'N'; label 1 for 'Y'."""
    flag = F.col("veh_hnr_fl")
    per_unit = units.groupBy(*S.UNIT_KEY).agg(
        F.count(flag).alias("_flags"),
        F.sum((flag == S.HIT_AND_RUN_YES).cast("int")).alias("_yes"),
        F.sum((flag == "N").cast("int")).alias("_no"),
        F.count("*").alias("unit_rows"),
        F.max(L.valid_vin("vin").cast("int")).alias("has_valid_vin"),
        F.max(F.col("veh_transp_name").isNotNull().cast("int")).alias("has_transport"),
        *[F.max(_code(c)).alias(c) for c in HNR_CATEGORICAL],
        *[F.max(c).alias(c) for c in S.COUNTERS],
    )
    flags = F.col("_flags")
    consistent = per_unit.where((flags > 0) & ((F.col("_yes") == flags) | (F.col("_no") == flags)))
    return consistent.select(
        *S.UNIT_KEY,
        (F.col("_yes") == flags).cast("double").alias("label"),
        *HNR_CATEGORICAL,
        *_numeric(HNR_NUMERIC),
    )


def hit_and_run_model(units: DataFrame) -> DataFrame:
    """Probability that a held-out unit fled the scene, from its other recorded attributes."""
    examples = hit_and_run_examples(units)
    return _fit_and_score(examples, list(S.UNIT_KEY), HNR_CATEGORICAL, HNR_NUMERIC, "p_hit_and_run")


# ------------------------------------------------------------ crash severity
SEVERITY_NUMERIC = [
    "units",
    "unit_rows",
    "deaths",
    "injuries",
    "incap",
    "nonincap",
    "possible",
    "hit_and_run_units",
    "pedestrians",
    "persons",
    "killed",
    "incap_persons",
    "nonincap_persons",
    "possible_persons",
    "uninjured_persons",
    "crash_speed_limit",
]
SEVERITY_CATEGORICAL = ["cnty_nm"]


def severity_examples(reports: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per crash with a known current severity, with unit and person aggregates."""
    current = latest_reports(reports, "crash_sev_id", "crash_speed_limit", "cnty_nm").where(F.col("crash_sev_id").isNotNull())
    u = units.groupBy("crash_id").agg(
        F.count_distinct("unit_nbr").alias("units"),
        F.count("*").alias("unit_rows"),
        F.sum("death_cnt").alias("deaths"),
        F.sum("tot_injry_cnt").alias("injuries"),
        F.sum("incap_injry_cnt").alias("incap"),
        F.sum("nonincap_injry_cnt").alias("nonincap"),
        F.sum("poss_injry_cnt").alias("possible"),
        F.sum((F.col("veh_hnr_fl") == "Y").cast("int")).alias("hit_and_run_units"),
        F.sum((F.col("unit_desc_id") == S.PEDESTRIAN).cast("int")).alias("pedestrians"),
    )
    sev = F.col("prsn_injry_sev_id")
    p = persons.groupBy("crash_id").agg(
        F.count("*").alias("persons"),
        F.sum((sev == "KILLED").cast("int")).alias("killed"),
        F.sum((sev == "INCAPACITATING INJURY").cast("int")).alias("incap_persons"),
        F.sum((sev == "NON-INCAPACITATING INJURY").cast("int")).alias("nonincap_persons"),
        F.sum((sev == "POSSIBLE INJURY").cast("int")).alias("possible_persons"),
        F.sum((sev == "NOT INJURED").cast("int")).alias("uninjured_persons"),
    )
    joined = current.join(u, "crash_id", "left").join(p, "crash_id", "left")
    return joined.select(
        "crash_id", "crash_sev_id", *[_code(c).alias(c) for c in SEVERITY_CATEGORICAL], *_numeric(SEVERITY_NUMERIC)
    )


def crash_severity_classifier(reports: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """Predicted severity class of held-out crashes (multinomial logistic regression).

    Class probabilities are shrunk towards the training class shares with the
    weight that predicts a validation tenth of the training crashes best, so
    without signal the prediction is the most frequent class.
    """
    examples = _materialised(severity_examples(reports, units, persons))
    train = examples.where(~is_holdout())
    held = examples.where(is_holdout())
    if train.isEmpty():
        # No training crashes: no class can be predicted.
        return held.select("crash_id", F.lit(None).cast("string").alias("predicted_sev"))
    indexer = StringIndexer(inputCol="crash_sev_id", outputCol="label").fit(train)
    classes = indexer.labels
    lr = {"family": "multinomial", "maxIter": 200, "regParam": 0.001, "elasticNetParam": 0.0}

    def shares(df: DataFrame) -> list[float]:
        counts = {r["crash_sev_id"]: r["n"] for r in df.groupBy("crash_sev_id").agg(F.count("*").alias("n")).collect()}
        total = sum(counts.values())
        return [counts.get(c, 0) / total for c in classes]

    def predicted(scored: DataFrame, weight: float, prior: list[float]) -> Column:
        probs = vector_to_array("probability")
        mixed = F.array(*[F.lit(weight) * probs[i] + F.lit((1 - weight) * prior[i]) for i in range(len(classes))])
        return F.array_position(mixed, F.array_max(mixed)).cast("int")

    fit_part = indexer.transform(train.where(~is_validation()))
    check_part = indexer.transform(train.where(is_validation()))
    prior = shares(train)
    if len(classes) < 2 or fit_part.isEmpty() or check_part.isEmpty():
        # Too little training data to compare a model with the class shares.
        majority = classes[max(range(len(classes)), key=lambda i: (prior[i], -i))]
        return held.select("crash_id", F.lit(majority).alias("predicted_sev"))
    probe = _pipeline(SEVERITY_CATEGORICAL, SEVERITY_NUMERIC, "label", **lr).fit(fit_part)
    prior = shares(train.where(~is_validation()))
    checked = probe.transform(check_part)
    hits = checked.agg(
        F.count("*").alias("n"),
        *[
            F.avg((predicted(checked, w, prior) != F.col("label").cast("int") + 1).cast("double")).alias(f"w{i}")
            for i, w in enumerate(BLEND_WEIGHTS)
        ],
    ).first()
    errors = [hits[f"w{i}"] for i in range(len(BLEND_WEIGHTS))]
    spreads = [None if e is None else (e * (1 - e)) ** 0.5 for e in errors]
    weight = _one_standard_error_choice(errors, spreads, hits["n"])
    prior = shares(train)
    if weight == 0.0:
        # The model adds nothing over the class shares: predict the most frequent class.
        majority = classes[max(range(len(classes)), key=lambda i: (prior[i], -i))]
        return held.select("crash_id", F.lit(majority).alias("predicted_sev"))
    model = _pipeline(SEVERITY_CATEGORICAL, SEVERITY_NUMERIC, "label", **lr).fit(indexer.transform(train))
    scored = model.transform(held)
    names = F.array(*[F.lit(v) for v in classes])
    return scored.select("crash_id", F.element_at(names, predicted(scored, weight, prior)).alias("predicted_sev"))

"""Quality rules whose cutoffs provably reject few good documents.

Every document must pass fixed base rules. Beyond those, learned rules reject
texts in which a measure, such as the share of symbols, is too high. Labelled
documents set the cutoffs, one for each rule and stratum (here: language).

The labelled documents fall into two halves by a hash of their ids. One half
proposes cutoffs for all rules of a stratum together, from mild to strict, each
worth the good documents it costs. The holdout half tests them in that order by
an exact binomial bound, and the last one that passes before any fails is used:
with the stated confidence, over all strata together, the rules reject at most
the stated share of a stratum's good documents. As the tests stop at the first
failure, their number costs no confidence, and all rules share one allowance.
Where too few labels exist to prove anything, the rules are not applied.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import saved, table

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
WINDOW = 5
#: Learned rules: measure -> (counted, total) columns; a document's value is their ratio.
RULES = {"symbols": ("n_symbols", "word_chars"), "echoes": ("n_echo_words", "n_words")}
#: Measures are compared in steps of 1/STEPS.
STEPS = 1000
#: A cutoff may reject one good document of the labelled ones only for this many bad ones.
BAD_PER_GOOD = 10
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_echo_words long"


def measures(text: str) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII blanks only
    n = len(words)
    chars = len(text) - sum(map(text.count, BLANKS))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    repeated = echoes = 0
    if n > 1:
        hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
        echoes = int((hashes[1:] == hashes[:-1]).sum())
        if n > WINDOW:
            windows = np.zeros(n - WINDOW + 1, np.uint64)
            for i in range(WINDOW):
                windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : n - WINDOW + 1 + i]
            ordered = np.sort(windows)
            twice = ordered[1:][ordered[1:] == ordered[:-1]]
            if len(twice):
                covered = np.zeros(n, bool)
                found = np.isin(windows, twice)
                for i in range(WINDOW):
                    covered[i : n - WINDOW + 1 + i] |= found
                repeated = int(covered.sum())
    return n, chars, symbols, len(lines) - len(set(lines)), repeated, echoes


def text_measures(text_column: str) -> Column:
    """A struct with the ``MEASURES`` of a text column.

    It is declared as not deterministic, which keeps Spark from taking the measures
    again for each filter and column that uses them.
    """
    names = [m.split()[0] for m in MEASURES.split(", ")]

    def measure(texts: pa.Array) -> pa.Array:
        rows = np.array([measures(t.as_py() or "") for t in texts], np.int64).reshape(-1, len(names))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names)

    return F.arrow_udf(measure, f"struct<{MEASURES.replace(' long', ':bigint')}>").asNondeterministic()(text_column)


def base_failed(m: Column) -> Column:
    """Under ten words, or over a fifth of the words in repeated passages."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def _step(m: Column, rule: str) -> Column:
    counted, total = RULES[rule]
    return F.floor(STEPS * m[counted] / F.greatest(m[total], F.lit(1))).cast("int")


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), by the continued fraction of the incomplete beta function."""
    if k >= n:
        return 1.0
    a, b, x = k + 1.0, float(n - k), p  # 1 - I_p(k + 1, n - k)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    upper = x < (a + 1) / (a + b + 2)
    if not upper:
        a, b, x = b, a, 1 - x
    tiny = 1e-300
    c, d = 1.0, 1 - (a + b) * x / (a + 1)
    d = 1 / (d if abs(d) > tiny else tiny)
    fraction, m = d, 0
    while True:
        m += 1
        for numerator in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 + numerator * d
            d = 1 / (d if abs(d) > tiny else tiny)
            c = 1 + numerator / c
            c = c if abs(c) > tiny else tiny
            fraction *= d * c
        if abs(d * c - 1) < 1e-12:
            break
    tail = front * fraction / a
    return min(1.0, max(0.0, 1 - tail if upper else tail))


def proposed_cutoffs(chosen_on: dict[tuple[int, int], int]) -> list[tuple[int, int]]:
    """(good documents lost, cutoff) for one rule, from mild to strict; documents above a cutoff are rejected.

    ``chosen_on`` counts documents by (quality, step). Each cutoff gains more than all milder ones. Of a
    range that does equally well, the middle leaves most room to documents on either side.
    """
    found, value, gain, lost = [], 0, 0, 0
    steps = sorted({0, *(s for _, s in chosen_on)}, reverse=True)
    for step, below in zip(steps, steps[1:]):
        good = chosen_on.get((1, step), 0)
        lost += good
        value += chosen_on.get((0, step), 0) - BAD_PER_GOOD * good
        if value > gain:
            gain = value
            found.append((lost, (below + step - 1) // 2))
    return found


def safe_cutoffs(holdout: dict[tuple[int, ...], int], chosen_on: list[dict[tuple[int, int], int]], most_rejected: float, error: float) -> list[int | None]:
    """The strictest proven cutoffs of one stratum, one for each rule; None where a rule is not applied.

    ``holdout`` counts good documents by their steps in all rules, ``chosen_on`` has the other half's
    counts for each rule. Cutoffs that cost fewest good documents there are tried first, then high ones.
    """
    good = sum(holdout.values())
    cutoffs: list[int | None] = [None] * len(chosen_on)
    passed, rejected = dict(holdout), 0
    for _, minus, rule in sorted((lost, -cutoff, rule) for rule, counts in enumerate(chosen_on) for lost, cutoff in proposed_cutoffs(counts)):
        over = [steps for steps in passed if steps[rule] > -minus]
        rejected += sum(passed.pop(steps) for steps in over)
        if not good or binomial_cdf(rejected, good, most_rejected) > error:
            break
        cutoffs[rule] = -minus
    return cutoffs


def learned_cutoffs(measured: DataFrame, labels: DataFrame, most_rejected: float = 0.05, error: float = 0.05) -> list[tuple]:
    """(stratum, cutoff per rule) from labelled documents.

    ``measured`` has id, stratum and m (the measures); ``labels`` id and quality. All labelled documents
    are counted by Spark; the driver gets one count for each combination of steps that occurs in a stratum.
    """
    labelled = measured.where(~base_failed(F.col("m"))).join(labels.where("quality in (0, 1)"), "id")
    steps = F.array(*(F.least(_step(F.col("m"), r), F.lit(STEPS)) for r in RULES)).alias("steps")
    half = (F.pmod(F.xxhash64("id"), F.lit(2)) == 0).alias("holdout")
    counted = labelled.select("stratum", "quality", half, steps).groupBy("stratum", "quality", "holdout", "steps").agg(F.count(F.lit(1)).alias("n"))
    holdout, other = defaultdict(dict), defaultdict(lambda: [Counter() for _ in RULES])
    for row in counted.collect():
        if not row["holdout"]:
            for counts, step in zip(other[row["stratum"]], row["steps"]):
                counts[row["quality"], step] += row["n"]
        elif row["quality"] == 1:
            holdout[row["stratum"]][tuple(row["steps"])] = row["n"]
    strata = sorted({*holdout, *other}, key=str)
    return [(s, *safe_cutoffs(holdout[s], other[s], most_rejected, error / len(strata))) for s in strata]


def judged(measured: DataFrame, cutoffs: list[tuple]) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    kind = measured.schema["stratum"].dataType.simpleString()
    limits = measured.sparkSession.createDataFrame(cutoffs, f"of {kind}, {', '.join(f'{r} int' for r in RULES)}")
    found = measured.join(F.broadcast(limits), F.col("stratum").eqNullSafe(F.col("of")), "left")
    over = [F.coalesce(_step(F.col("m"), r) > F.col(r), F.lit(False)) for r in RULES]
    failed = base_failed(F.col("m"))
    rejected = over[0]
    for o in over[1:]:
        rejected = rejected | o
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected).drop("of", *RULES)


def _measured(documents: DataFrame, id_column: str, text_column: str, stratum_column: str, *more: Column) -> DataFrame:
    return documents.select(F.col(id_column).alias("id"), F.col(stratum_column).alias("stratum"), text_measures(text_column).alias("m"), *more)


def judge_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang") -> DataFrame:
    """The measures, ``base_failed`` and ``kept`` for every row of ``documents``.

    ``labels`` has the ids and ``quality`` (1 good, 0 bad; rows with other values are not used).
    NULL and empty texts have no words and fail the base rules. NULL strata are a stratum of
    their own, a stratum without labels has base rules only, repeated rows are judged each, and an
    empty table gives no rows. Other columns are not read.
    """
    measured = saved(_measured(documents, id_column, text_column, stratum_column))
    cutoffs = learned_cutoffs(measured, labels.select(F.col(id_column).alias("id"), "quality"))
    first, last = ([f"m.{c}" for c in measured.schema["m"].dataType.names if (c == "n_echo_words") == more] for more in (False, True))
    return judged(measured, cutoffs).select(F.col("id").alias(id_column), *first, "base_failed", "kept", *last)


def keep_good_documents(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang") -> DataFrame:
    """The rows of ``documents`` that ``judge_quality`` keeps, with all their columns.

    Measures are taken twice, once for the cutoffs and once to filter, so that no text is shuffled.
    """
    cutoffs = learned_cutoffs(_measured(documents, id_column, text_column, stratum_column), labels.select(F.col(id_column).alias("id"), "quality"))
    rows = _measured(documents, id_column, text_column, stratum_column, F.struct("*").alias("row"))
    return judged(rows, cutoffs).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts for all documents, with cutoffs by language."""
    return judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))

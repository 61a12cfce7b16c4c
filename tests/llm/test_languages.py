import itertools
import random

import numpy as np
import pytest
from helpers_llm import ODD_TEXTS, documents
from pyspark.sql import functions as F

from crashlens.llm.languages import best_labels, document_languages, fit_languages, identify, identify_languages


@pytest.mark.parametrize("seed", range(30))
def test_labels_equal_the_best_of_all_labelings(seed):
    r = random.Random(seed)
    languages, words, cost = r.randint(1, 3), r.randint(1, 7), r.choice([0, 1, 3])
    scores = np.array([[-r.randint(0, 6) for _ in range(languages)] for _ in range(words)], float)

    def worth(labels):
        return sum(scores[i, label] for i, label in enumerate(labels)) - cost * sum(a != b for a, b in itertools.pairwise(labels))

    assert worth(best_labels(scores, cost)) == max(map(worth, itertools.product(range(languages), repeat=words)))


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(truth, "doc_id").collect()
    assert len(rows) == truth.count()
    held = [r.lang == r.lang_pred for r in rows if r.held_out]
    assert 250 < len(held) < 420 and sum(held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.fixture(scope="module")
def model(spark):
    # Made-up samples of four languages, one of them in another script.
    samples = {
        "en": "the weather was nice and we went for a walk through the old town with our friends",
        "de": "das wetter war schön und wir gingen mit unseren freunden durch die alte stadt spazieren",
        "fr": "le temps était beau et nous sommes allés nous promener dans la vieille ville avec nos amis",
        "el": "ο καιρός ήταν καλός και πήγαμε βόλτα στην παλιά πόλη με τους φίλους μας",
    }
    rows = [(text, lang) for lang, text in samples.items()] + [(None, "en"), ("text", None), (None, None), ("", "xx")]
    return fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_spans_of_a_mixed_text(model):
    parts = [("en", "We went for a walk through the town"), ("el", "με τους φίλους μας"), ("de", "und wir gingen durch die alte Stadt spazieren")]
    text = " ".join(p for _, p in parts)
    lang, share, spans = identify(model, text, 4.0)
    assert [(s["lang"], text[s["start"] : s["end"]]) for s in spans] == parts
    assert lang == "de" and 0.4 < share < 0.6


def test_odd_texts_and_clashing_columns(spark, model):
    table = documents(spark, ODD_TEXTS + ["Ωmega", "123 !?", "́", "И"]).withColumn("language", F.lit("clash")).withColumn("share", F.lit(1))
    found = identify_languages(table, model)
    assert found.columns == table.columns
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(ODD_TEXTS) + 4
    for row in rows.values():
        lettered = any(c.isalpha() for c in row.text or "")
        assert (row.language.lang in model.languages) == lettered and (row.language.lang == "und") != lettered
        assert bool(row.language.spans) == lettered and (row.language.share > 0) == lettered


def test_very_long_texts(model):
    assert identify(model, "x" * 5_000_000, 10.0)[1] == 1
    lang, share, _ = identify(model, "the old town " * 200_000 + "με τους φίλους " * 50_000, 10.0)
    assert lang == "en" and 0.6 < share < 0.8


def test_nothing_to_learn_from(spark):
    empty = fit_languages(documents(spark, []))
    assert empty.languages == []
    assert [r.language.lang for r in identify_languages(documents(spark, ["text", None]), empty).collect()] == ["und", "und"]
    assert identify_languages(documents(spark, []), empty).count() == 0

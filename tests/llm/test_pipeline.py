"""All stages of the pipeline, one after another, over odd texts, repeated rows and an empty table."""

import tempfile

import corpus_pipeline
from helpers_llm import ODD_TEXTS, documents


def packed(spark, scratch, rows):
    folder = tempfile.mkdtemp(dir=scratch)
    rows.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (1, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_odd_texts_and_copies(spark, scratch):
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "ember", "maple") for b in ("light", "fall", "wood", "song")]
    clean = [" ".join(words[i:] + words[:i]) + f".\nA closing line of text number {i * i + 1000}." for i in (0, 7, 13)]
    rows = packed(spark, scratch, documents(spark, ODD_TEXTS + clean + clean))
    first = len(ODD_TEXTS)
    kept = {r.doc_id for r in rows}
    assert {first, first + 1, first + 2} <= kept  # clean texts stay, each once
    assert not {first + 3, first + 4, first + 5} & kept
    assert not {i for i, t in enumerate(ODD_TEXTS) if len((t or "").split()) < 10} & kept


def test_empty_table(spark, scratch):
    assert packed(spark, scratch, documents(spark, [])) == []

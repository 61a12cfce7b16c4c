"""Language identification of whole texts, also of those that mix languages.

A language is learned as the frequencies of its letter pairs and triples, counted by
Spark over labelled texts. In a text, every word gets one score per language. The
word's script, told by ranges of code points, leaves only languages written in it.
A Viterbi search then labels the words: each change of language costs a fixed
penalty, so single odd words don't break a span, but a quoted passage does. The
text's language is the one with most letters.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import table

UNDETERMINED = "und"
BUCKETS = 1 << 16
LETTERS_AT_ONCE = 1 << 20
TASK_LANGUAGES = 64
IMPOSSIBLE = -1e6
#: First code points of the ranges that one script, or scripts of one kind, take up.
SCRIPT_STARTS = np.array(
    [
        0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0900, 0x0980, 0x0A00, 0x0A80, 0x0B00, 0x0B80, 0x0C00, 0x0C80, 0x0D00, 0x0D80,
        0x0E00, 0x0E80, 0x0F00, 0x1000, 0x10A0, 0x1100, 0x1200, 0x1780, 0x1800, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0xAC00, 0xD7B0,
    ]
)
#: Later ranges of scripts that have an earlier one: Latin and Greek additions, and Hangul letters.
SAME_SCRIPT = {0x1E00: 0x0000, 0x1F00: 0x0370, 0x1100: 0xAC00}
SCRIPTS = np.array([int(np.searchsorted(SCRIPT_STARTS, SAME_SCRIPT.get(int(s), s))) for s in SCRIPT_STARTS])


class LanguageModel(NamedTuple):
    """``scores``: log frequencies by (bucket, language). ``written``: whether a language uses a script."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray


@functools.cache
def _lower_letters() -> np.ndarray:
    """Lower-case code point of each letter or mark, 0 for all other characters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha() or unicodedata.category(char)[0] == "M":
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _letters(text: str) -> np.ndarray:
    return _lower_letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]


def _features(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the letters, and the buckets of the pair and the triple that each is the end or the middle of."""
    at = np.flatnonzero(letters)
    around = np.concatenate([[0], letters, [0]]).astype(np.uint32)
    before, here, after = around[at], around[at + 1], around[at + 2]
    pair = before * np.uint32(0x9E3779B1) + here * np.uint32(0x85EBCA77)
    triple = (pair ^ (pair >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + after * np.uint32(0x27D4EB2F)
    return at, (pair >> np.uint32(16)).astype(np.int64), (triple >> np.uint32(16)).astype(np.int64) + BUCKETS


def _script(letters: np.ndarray) -> np.ndarray:
    return SCRIPTS[np.searchsorted(SCRIPT_STARTS, letters, side="right") - 1]


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", max_texts: int = 1_000_000) -> LanguageModel:
    """Learn the languages of the ``labelled`` texts.

    Of a language with more than ``max_texts`` texts, about that many are used,
    chosen by a hash of the text. Rows with a NULL text or language are left out.
    The model takes 1 MB per language.
    """
    texts = labelled.select(F.col(f"`{language_column}`").alias("lang"), F.col(f"`{text_column}`").alias("text")).dropna()
    shares = texts.groupBy(F.col("lang").alias("of")).agg((F.lit(max_texts) / F.count(F.lit(1))).alias("share"))
    drawn = (F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)) < F.col("share")
    chosen = texts.join(F.broadcast(shares), (F.col("lang") == F.col("of")) & drawn).select("lang", "text")
    n_buckets = 2 * BUCKETS + len(SCRIPT_STARTS) + 1

    def tell(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, n in counts.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(n[used])], ["lang", "bucket", "n"])
        counts.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                letters = _letters(text)
                for start in range(0, len(letters), LETTERS_AT_ONCE):
                    part = letters[start : start + LETTERS_AT_ONCE]
                    at, pairs, triples = _features(part)
                    seen = np.concatenate([pairs, triples, _script(part[at]) + 2 * BUCKETS])
                    if lang not in counts:
                        if len(counts) == TASK_LANGUAGES:
                            yield from tell(counts)
                        counts[lang] = np.zeros(n_buckets, np.int64)
                    np.add.at(counts[lang], seen, 1)
        yield from tell(counts)

    totals = chosen.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(totals.column("lang").to_pylist()))
    numbers = {lang: i for i, lang in enumerate(languages)}
    n = np.zeros((n_buckets, len(languages)))
    n[totals.column("bucket").to_numpy(), [numbers[lang] for lang in totals.column("lang").to_pylist()]] = totals.column("n").to_numpy()
    grams, scripts = n[: 2 * BUCKETS].reshape(2, BUCKETS, -1), n[2 * BUCKETS :]
    smooth = np.log(grams + 0.5) - np.log(grams.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    return LanguageModel(languages, (smooth / 2).reshape(2 * BUCKETS, -1).astype(np.float32), scripts >= 0.01 * scripts.sum(axis=0))


def _word_scores(model: LanguageModel, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the words, their numbers of letters, and one score per word and language."""
    starts, sizes, scores = [], [], []
    position = 0
    while position < len(letters):
        end = min(position + LETTERS_AT_ONCE, len(letters))
        while end < len(letters) and letters[end - 1] and letters[end] and end - position < 2 * LETTERS_AT_ONCE:
            end += 1  # a part ends where a word does, unless the word never ends
        part = letters[position:end]
        at, pairs, triples = _features(part)
        if len(at):
            first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            each = np.add.reduceat(model.scores[pairs] + model.scores[triples], first, axis=0, dtype=np.float64)
            written = model.written[_script(part[at[first]])]
            each[~written & written.any(axis=1, keepdims=True)] = IMPOSSIBLE
            starts.append(at[first] + position)
            sizes.append(np.diff(first, append=len(at)))
            scores.append(each)
        position = end
    return np.concatenate(starts), np.concatenate(sizes), np.concatenate(scores)


def best_labels(scores: np.ndarray, switch_cost: float) -> np.ndarray:
    """Language number of each word on the path with the highest sum of scores less ``switch_cost`` per change."""
    totals = scores.sum(axis=0)
    best = int(totals.argmax())
    gains = np.concatenate([np.zeros((1, scores.shape[1])), (scores - scores[:, [best]]).cumsum(axis=0)])
    if (gains - np.minimum.accumulate(gains, axis=0)).max() <= switch_cost / 2:
        return np.full(len(scores), best)  # no passage gains enough in another language to pay for its changes
    path, came_from, so_far = np.empty(len(scores), np.int64), [], [0.0] * scores.shape[1]
    for word in scores.tolist():
        top = max(so_far)
        leader, after_change = so_far.index(top), top - switch_cost
        came_from.append([leader if total < after_change else i for i, total in enumerate(so_far)])
        so_far = [(after_change if total < after_change else total) + score for total, score in zip(so_far, word)]
    label = so_far.index(max(so_far))
    for i in range(len(scores) - 1, -1, -1):
        path[i] = label
        label = came_from[i][label]
    return path


def identify(model: LanguageModel, text: str | None, switch_cost: float) -> tuple[str, float, list[dict]]:
    """(language, its share of the letters, spans) of one text."""
    letters = _letters(text or "")
    if not model.languages or not any(c.isalpha() for c in text or ""):
        return UNDETERMINED, 0.0, []
    starts, sizes, scores = _word_scores(model, letters)
    labels = best_labels(scores, switch_cost)
    totals = np.bincount(labels, sizes, len(model.languages))
    first = np.flatnonzero(np.diff(labels, prepend=-1))
    last = np.append(first[1:], len(labels)) - 1
    spans = [{"start": s, "end": e, "lang": model.languages[i]} for s, e, i in zip(starts[first].tolist(), (starts[last] + sizes[last]).tolist(), labels[first].tolist())]
    return model.languages[int(totals.argmax())], float(totals.max() / totals.sum()), spans


def identify_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text", switch_cost: float = 10.0) -> DataFrame:
    """``documents`` with a column ``language``: ``lang``, ``share`` of the letters, and ``spans`` (start, end, lang).

    Places count characters from 0, ends excluded. NULL texts and texts without a letter
    are ``und`` with share 0 and no spans, and so is every text if the model knows no
    language. All rows and other columns are kept; a column already named
    ``language`` is replaced in its place.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
    kind = pa.struct([("lang", pa.string()), ("share", pa.float64()), ("spans", pa.list_(span))])

    @F.arrow_udf("lang string, share double, spans array<struct<start int, end int, lang string>>")
    def languages(texts: pa.Array) -> pa.Array:
        found = (identify(shared.value, text.as_py(), switch_cost) for text in texts)
        return pa.array([dict(zip(("lang", "share", "spans"), f)) for f in found], kind)

    return documents.withColumn("language", languages.asNondeterministic()(F.col(f"`{text_column}`")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from two thirds of them; the last third is held out to judge the result."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(documents.where(~held_out))
    found = identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.share").alias("score"))

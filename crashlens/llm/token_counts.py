"""Token counts of whole texts, looked up word by word.

Subword tokenizers that drop white space never merge across it, so a text's
token count is the sum of its words' counts. Words follow a steep frequency
curve. The lookup therefore has two tiers: a table of the corpus' most
frequent pre-tokens and their lengths, encoded once and broadcast, and a
bounded cache in each Python worker for all others. No pre-token of a text is
ever shuffled; only each task's short list of frequent ones is.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import WordCache, hugging_face_tokenizer, table, tokenizer_file

#: The pre-token pattern that word-end BPE vocabularies of this kind declare.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Scripts in which the pattern's classes are the same in every Unicode version.
PLAIN_SCRIPT = regex.compile(r"[\x20-\x7e\xa1-ɏ]*")
TASK_WORDS = 1 << 17
TASK_FREQUENT = 4096


def words_of(text: str) -> list[str]:
    """``text`` cut at its plain blanks and line feeds, which no token crosses."""
    return text.replace("\n", " ").split(" ")


def pre_tokens(word: str) -> list[str] | None:
    """Normalised pre-tokens of one word, or None if only the tokenizer can tell them."""
    if not PLAIN_SCRIPT.fullmatch(word):
        return None
    return PRE_TOKEN.findall(unicodedata.normalize("NFC", word).lower())


def frequent_pre_tokens(texts: DataFrame, size: int) -> list[str]:
    """About the ``size`` most frequent pre-tokens of the one-column ``texts``.

    Every task reads all its texts and reports its own most frequent
    pre-tokens. The choice only steers speed, never a count.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                words.update(words_of(text.as_py() or ""))
                if len(words) > TASK_WORDS:
                    words = Counter(dict(words.most_common(TASK_WORDS // 4)))
        tokens: Counter[str] = Counter()
        for word, n in words.items():
            for token in pre_tokens(word) or ():
                tokens[token] += n
        top = tokens.most_common(TASK_FREQUENT)
        yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["token", "n"])

    found = texts.mapInArrow(summarise, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return [r.token for r in found.orderBy(F.desc("n"), "token").limit(size).collect()]


def counter(definition: str, frequent: dict[str, int]) -> Callable[[str], int]:
    """A function from a text to its token count, with its worker's caches."""
    tokenizer = hugging_face_tokenizer(definition)
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def encoded(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    rare = WordCache(encoded)

    def look_up(token: str) -> int:
        return frequent.get(token) or rare[token]

    def word_tokens(word: str) -> int:
        tokens = pre_tokens(word)
        return encoded(word) if tokens is None else sum(map(look_up, tokens))

    words = WordCache(word_tokens)

    def count(text: str) -> int:
        # Strings of special tokens may span words, so such texts go to the tokenizer whole.
        if any(s in text for s in specials):
            return encoded(text)
        return sum(map(words.__getitem__, words_of(text)))

    return count


_counters: dict[int, Callable[[str], int]] = {}


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text", frequent: int = 65_536) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row of ``documents``.

    Counts are those of the tokenizer file without begin, end or padding
    tokens. The file must declare a lower-casing BPE that splits by
    ``PRE_TOKEN``. NULL texts count as empty, repeated rows are counted each,
    NULL ids stay NULL, and an empty table gives no rows. Other columns are not
    read. ``frequent`` bounds the broadcast table.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    tokenizer = hugging_face_tokenizer(definition)
    tokens = frequent_pre_tokens(texts.select("text"), frequent)
    lengths = {t: len(e.ids) for t, e in zip(tokens, tokenizer.encode_batch(tokens, add_special_tokens=False))}
    shared = spark.sparkContext.broadcast((definition, lengths))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = id(shared.value)
        if key not in _counters:
            _counters.clear()
            _counters[key] = counter(*shared.value)
        n_tokens = _counters[key]
        for batch in batches:
            values = [text.as_py() or "" for text in batch.column(1)]
            sizes = pa.array([len(v.encode()) for v in values], pa.int64())
            counts = pa.array([n_tokens(v) for v in values], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, counts], ["id", "n_bytes", "n_tokens"])

    counted = texts.mapInArrow(count, f"id {documents.schema[id_column].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with those over a 2,048-token context marked."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))

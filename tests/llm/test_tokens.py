import random
import tracemalloc
import zlib

import numpy as np
import pytest
import sentencepiece
from helpers_llm import ODD_TEXTS, documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm.common import WordCache, tokenizer_file
from crashlens.llm.packing import ByteIds, pack_documents, packing_patterns
from crashlens.llm.pieces import PieceVocabulary, piece_functions
from crashlens.llm.token_counts import count_tokens, counter


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return ODD_TEXTS + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]


def test_counts_equal_the_tokenizer(spark, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    found = count_tokens(documents(spark, texts).withColumn("n_tokens", F.lit("clash")), tokenizer_file("word_bpe_49k.json"), frequent=50)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 2048), text


def test_counts_of_an_empty_table(spark):
    assert count_tokens(documents(spark, []), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_pieces_equal_the_library(spark, texts):
    encode, decode, encode_checked = piece_functions(spark, tokenizer_file("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    rows = documents(spark, texts).select("doc_id", encode("text").alias("ids"), encode_checked("text").alias("checked")).select("*", decode("ids").alias("back")).collect()
    for r in rows:
        text = texts[r.doc_id]
        assert r.ids == (None if text is None else library.encode(text)), text
        assert r.back == (None if text is None else library.decode(r.ids)), text
        assert r.checked.ids == r.ids and r.checked.round_trip == (r.back == text), text


def test_any_ids_decode_as_by_the_library():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    pieces, library, r = PieceVocabulary(model), sentencepiece.SentencePieceProcessor(model_proto=model), random.Random(5)
    for most in (300, 32_000):  # the first ids are control pieces and single bytes
        for _ in range(2000):
            ids = [r.randrange(3, most) for _ in range(8)]
            assert pieces.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_search_gives_out_pieces_before_a_long_word_ends():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        vocabulary = PieceVocabulary(f.read())
    word = "thereading" * 400
    read = []

    class Watched(str):
        def __iter__(self):
            for i, character in enumerate(str(self)):
                read.append(i)
                yield character

    next(vocabulary.search(Watched(word)))
    assert max(read) < 10 * vocabulary.longest


def test_packing_places_every_id_once(spark, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = pack_documents(documents(spark, texts).withColumn("offset", F.lit(1)), tokenizer_file("byte_bpe_50k.json"), capacity=1024).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert by_document.keys() == set(range(len(texts)))
    for doc_id, pieces in by_document.items():
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024
    tokens = sum(r.length for r in rows)
    assert len(by_sequence) <= 1.05 * tokens / 1024 + 1


def test_packing_an_empty_table(spark):
    assert pack_documents(documents(spark, []), tokenizer_file("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("count", [1, 37, 5000])
def test_patterns_meet_the_demand_exactly(count):
    lengths, n = np.unique(np.random.default_rng(count).integers(1, 257, count), return_counts=True)
    demand = dict(zip(lengths.tolist(), n.tolist()))
    packed = {}
    patterns = packing_patterns(demand, 256)
    for pattern, times in patterns:
        assert sum(length * k for length, k in pattern.items()) <= 256
        for length, k in pattern.items():
            packed[length] = packed.get(length, 0) + k * times
    assert packed == demand
    if count == 5000:
        assert sum(t for _, t in patterns) <= 1.02 * sum(k * v for k, v in demand.items()) / 256


def test_caches_stay_small_with_long_unbroken_lines():
    r = random.Random(1)
    lines = ["".join(r.choices("的一是不了人我在有他这为之大来以个中上们", k=2000)) for _ in range(3000)]
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        pieces = PieceVocabulary(f.read())
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        byte_level = ByteIds(f.read())
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        count = counter(f.read(), {})
    tracemalloc.start()
    try:
        for encode in (byte_level.encode, count):
            before = tracemalloc.get_traced_memory()[0]
            for line in lines:
                encode(line)
            assert tracemalloc.get_traced_memory()[0] - before < 50_000_000
        before = tracemalloc.get_traced_memory()[0]
        for line in lines[:200]:
            pieces.encode(line)
        assert tracemalloc.get_traced_memory()[0] - before < 50_000_000
    finally:
        tracemalloc.stop()


def test_word_cache_forgets_but_never_errs():
    asked = []
    cache = WordCache(lambda w: asked.append(w) or len(w), words=2, longest=3)
    assert [cache[w] for w in ("a", "bb", "a", "long word", "long word", "ccc", "a")] == [1, 2, 1, 9, 9, 3, 1]
    assert asked == ["a", "bb", "long word", "long word", "ccc", "a"]


def test_pieces_of_an_empty_table_and_clashing_columns(spark):
    encode, decode, _ = piece_functions(spark, tokenizer_file("piece_bpe_32k.model"))
    assert documents(spark, []).select(decode(encode("text"))).count() == 0
    table = documents(spark, ["a b", None]).withColumn("ids", F.lit("clash"))
    assert [r.back for r in table.withColumn("back", decode(encode("text"))).orderBy("doc_id").collect()] == ["a b", None]

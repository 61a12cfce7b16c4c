"""Packing of tokenised documents into fixed-length sequences with little padding.

Documents are cut at multiples of the sequence length. Full pieces are
sequences of their own. The rest is a cutting-stock problem: the histogram of
piece lengths is demand, and a pattern says how many pieces of each length one
sequence takes. A linear program chooses how often to use each pattern. Its
columns are generated as needed: the dual prices value each length, and a
knapsack recursion finds the pattern worth most. Counts are rounded down, and what
is left over, a few pieces for each pattern, is packed first-fit by length.

The program only sees the histogram, whose size is bounded by the sequence length.
Spark ranks the pieces of each length and hands them to the patterns by rank.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.common import WordCache, hugging_face_tokenizer, number_within, saved, table, tokenizer_file

#: Length classes of the linear program; lengths are rounded up to capacity / CLASSES.
CLASSES = 256
#: The linear program stops when its packing is proven to be this close to the best.
GAP = 5e-4
#: Blanks that the tokenizer may join with a neighbouring blank.
BLANK_RUN = regex.compile(r" (?:\s|\Z)")
WORD_START = regex.compile(r" (?=\S)")

Pattern = dict[int, int]


def best_pattern(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern within ``capacity`` with the highest summed price (unbounded knapsack)."""
    useful = prices > 1e-12
    worth, size, index = prices[useful], lengths[useful], np.flatnonzero(useful)
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for c in range(1, capacity + 1):
        value[c], choice[c] = value[c - 1], -1
        fits = size <= c
        if fits.any():
            totals = np.where(fits, value[np.maximum(c - size, 0)] + worth, -1.0)
            k = int(totals.argmax())
            if totals[k] > value[c] + 1e-12:
                value[c], choice[c] = totals[k], k
    pattern, c = np.zeros(len(prices)), capacity
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            pattern[index[choice[c]]] += 1
            c -= int(size[choice[c]])
    return float(value[capacity]), pattern


def _times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Matrix times vector without threaded linear algebra, which can hang beside a JVM gateway."""
    return (matrix * vector).sum(axis=1)


def _enter(inverse: np.ndarray, change: np.ndarray, out: int) -> np.ndarray:
    """The basis inverse once a column, given as ``inverse`` times it, has replaced column ``out``."""
    row = inverse[out] / change[out]
    inverse = inverse - np.outer(change, row)
    inverse[out] = row
    return inverse


def greedy_patterns(lengths: np.ndarray, need: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A first packing for the linear program: one pattern per length, as columns, and their inverse.

    Each pattern is filled with the longest pieces left and used until one of its
    lengths runs out. It becomes that length's column; no later pattern holds the length.
    """
    left, columns, inverse = need.copy(), np.zeros((len(lengths), len(lengths))), np.eye(len(lengths))
    open_lengths = np.ones(len(lengths), bool)
    for _ in lengths:
        pattern, room = np.zeros(len(lengths)), capacity
        for k in np.flatnonzero(open_lengths)[::-1]:
            pattern[k] = room // lengths[k]
            room -= int(pattern[k] * lengths[k])
        held = np.flatnonzero(pattern)
        times = left[held] / pattern[held]
        spent = held[times.argmin()]
        left[held] = np.maximum(left[held] - times.min() * pattern[held], 0)
        open_lengths[spent] = False
        columns[:, spent] = pattern
        inverse = _enter(inverse, _times(inverse, pattern), spent)
    return columns, inverse


def fractional_patterns(demand: Pattern, capacity: int) -> list[tuple[Pattern, float]]:
    """Patterns and how often to use each, by linear programming with column generation.

    Prices are drawn towards a length's share of the capacity, which is what they come
    to when little is wasted; this keeps them from swinging between rounds.
    """
    lengths = np.array(sorted(demand))
    need = np.array([demand[n] for n in lengths], float)
    columns, inverse = greedy_patterns(lengths, need, capacity)
    used = np.maximum(_times(inverse, need), 0)
    calm = lengths / capacity
    least = float((calm * need).sum())  # no packing can do with fewer sequences
    # The rounds only run out when rounding errors keep the proof out of reach; every basis is a valid packing.
    for _ in range(20 * len(lengths)):
        if used.sum() <= least * (1 + GAP):
            break
        prices = inverse.sum(axis=0)
        for weight in (0.8, 0.4, 0.0):
            drawn = weight * calm + (1 - weight) * np.maximum(prices, 0)
            value, pattern = best_pattern(drawn, lengths, capacity)
            if (drawn * need).sum() / value > least:
                least, calm = float((drawn * need).sum() / value), drawn / value
            if (prices * pattern).sum() > 1 + 1e-7:
                break
        else:
            break
        change = _times(inverse, pattern)
        steps = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(steps.argmin())
        step = steps[out]
        used = np.maximum(used - step * change, 0)
        used[out] = step
        columns[:, out] = pattern
        inverse = _enter(inverse, change, out)
    return [({int(n): int(k) for n, k in zip(lengths, columns[:, i]) if k}, float(used[i])) for i in range(len(lengths))]


def first_fit(demand: Pattern, capacity: int) -> Counter:
    """Patterns that pack a small demand, longest pieces first, each into the fullest sequence it fits."""
    open_by_room: dict[int, list[Pattern]] = {}
    for length in sorted(demand, reverse=True):
        for _ in range(demand[length]):
            room = next((r for r in range(length, capacity + 1) if open_by_room.get(r)), None)
            pattern = {} if room is None else open_by_room[room].pop()
            pattern[length] = pattern.get(length, 0) + 1
            open_by_room.setdefault((capacity if room is None else room) - length, []).append(pattern)
    return Counter(tuple(sorted(p.items())) for patterns in open_by_room.values() for p in patterns)


def packing_patterns(demand: Pattern, capacity: int) -> list[tuple[Pattern, int]]:
    """(pattern, times used): together they hold exactly ``demand`` pieces of each length."""
    left, chosen = Counter(demand), Counter()
    for pattern, times in fractional_patterns(demand, capacity) if demand else []:
        whole = min([math.floor(times + 1e-6), *(left[n] // k for n, k in pattern.items())])
        if whole > 0:
            chosen[tuple(sorted(pattern.items()))] += whole
            left.subtract({n: k * whole for n, k in pattern.items()})
    chosen.update(first_fit({n: k for n, k in left.items() if k}, capacity))
    return [(dict(p), n) for p, n in sorted(chosen.items())]


def pack_pieces(pieces: DataFrame, order_columns: list[str], capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, from their ``length`` (1 to ``capacity``).

    Sequences hold at most ``capacity`` and are filled from offset 0 without gaps.
    ``order_columns`` should tell pieces apart. ``pieces`` is read several times, so pass saved rows.
    """
    spark = pieces.sparkSession
    unit = max(1, capacity // CLASSES)
    classed = pieces.withColumn("_class", F.ceil(F.col("length") / unit).cast("int"))
    counts = {r["_class"]: r["n"] for r in classed.groupBy("_class").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots, taken, first_sequence = [], Counter(), 0
    for pattern, times in packing_patterns(counts, capacity // unit):
        for length, each in pattern.items():
            slots.append((length, taken[length], taken[length] + each * times, each, first_sequence))
            taken[length] += each * times
        first_sequence += times
    by_rank = F.broadcast(spark.createDataFrame(slots, "slot_class int, from_rank long, to_rank long, each long, first_sequence long"))
    ranked = number_within(classed, "_class", order_columns, "_rank")
    fits = (F.col("_class") == F.col("slot_class")) & (F.col("_rank") >= F.col("from_rank")) & (F.col("_rank") < F.col("to_rank"))
    placed = ranked.join(by_rank, fits).withColumn("sequence_id", F.expr("first_sequence + (_rank - from_rank) div each"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *order_columns).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop("_class", "_rank", *by_rank.columns)


class ByteIds:
    """Ids of a byte-level BPE as little-endian 32-bit words, with words cached."""

    def __init__(self, definition: str):
        import json

        import tiktoken

        spec = json.loads(definition)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        self.tokenizer = hugging_face_tokenizer(definition)
        self.specials = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in spec["model"]["vocab"].items() if piece not in self.specials}
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.encoding = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.first = WordCache(self._word, 1 << 15)
        self.words = WordCache(lambda word: self._word(" " + word))

    def _word(self, word: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(word), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.specials):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        # A blank before anything but a blank always starts a new pre-token.
        first, *words = WORD_START.split(text) if BLANK_RUN.search(text) else text.split(" ")
        return self.first[first] + b"".join(map(self.words.__getitem__, words))


@functools.lru_cache(maxsize=2)
def byte_ids(definition: str) -> ByteIds:
    return ByteIds(definition)


def tokenised_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens) for each piece of each document's ids and end id."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_ids(shared.value).encode
        for batch in batches:
            rows, columns = [], ([], [], [], [])
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(encode(text.as_py() or "") + end)
                for at in range(0, len(ids), step):
                    piece = ids[at : at + step]
                    rows.append(row)
                    for column, value in zip(columns, (at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)], ["id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(cut, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of every document, with its place in a packed sequence.

    Columns: the id, ``start`` and ``length`` of the piece in its document's
    ids, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``. Every
    document ends with ``end_id``, so NULL and empty texts are one token long. Repeated
    rows are packed each, NULL ids stay NULL, an empty table gives no
    rows, and other columns are not read.
    """
    pieces = saved(tokenised_pieces(documents, tokenizer_path, capacity, end_id, id_column, text_column))
    return pack_pieces(pieces, ["id", "start"], capacity).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))

"""SentencePiece BPE encoding and decoding as a streaming Viterbi search.

A path through a text is a sequence of pieces. In a BPE vocabulary exactly one
path to each character boundary is the encoding of the text up to there: that
whose neighbouring pieces, taken two at a time, encode to themselves. The search
goes over the text once and keeps one backpointer for each of the last
boundaries a piece can reach back to. Whenever all of them lead back to one
common boundary, the ids before it are final and are given out, so the window
stays short however long the text is.

No piece goes on past the end of a word, so the search restarts at every word,
and a bounded cache in each Python worker holds the words already encoded.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import WordCache, table, tokenizer_file

BLANK = "▁"
WORD_START = re.compile(rf"(?<=[^{BLANK}])(?={BLANK})")
NEVER = float("-inf")
CACHED_PAIRS = 1 << 17
NO_CHARACTER = re.compile("[\udc80-\udcff]")


class PieceVocabulary:
    """Pieces of a SentencePiece BPE model without text normalisation, with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.strings = [BLANK if sp.is_unknown(i) else sp.id_to_piece(i) for i in ids]
        normal = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.ids = {self.strings[i]: i for i in normal}
        self.scores = {self.strings[i]: sp.get_score(i) for i in normal}
        self.byte_ids = {int(self.strings[i][3:5], 16): i for i in ids if sp.is_byte(i)}
        self.raw = [b"" if sp.is_control(i) else piece.replace(BLANK, " ").encode() for i, piece in enumerate(self.strings)]
        for byte, i in self.byte_ids.items():
            self.raw[i] = bytes([byte])
        self.longest = max(map(len, self.ids))
        self.beginnings = {piece[:i] for piece in self.ids for i in range(1, len(piece) + 1)}
        if any(BLANK in piece.lstrip(BLANK) for piece in self.ids):
            raise ValueError("pieces that span words are not supported")
        self.edges = functools.lru_cache(CACHED_PAIRS)(self._edges)
        self.adjacent = WordCache(lambda pair: self._adjacent(*pair), CACHED_PAIRS)
        self.follow = WordCache(self._follow, CACHED_PAIRS)
        self.feed_alone = not any("\n" in piece for piece in self.ids if len(piece) > 1)
        self.id_bytes = WordCache(self._id_bytes, CACHED_PAIRS)
        self.words = WordCache(lambda word: self._word(BLANK + word))
        self.bare = WordCache(self._word, CACHED_PAIRS)

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """First and last symbols that ``piece`` has while its characters merge, each with the score of the merge that ends it.

        None for a piece that merging does not give.
        """
        parts, first, last = list(piece), [], []
        while len(parts) > 1:
            merges = [(-self.scores[m], i) for i in range(len(parts) - 1) if (m := parts[i] + parts[i + 1]) in self.scores]
            if not merges:
                return None
            cost, i = min(merges)
            if i == 0:
                first.append((parts[0], -cost))
            if i == len(parts) - 2:
                last.append((parts[-1], -cost))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*first, (piece, NEVER)], [*last, (piece, NEVER)]

    def _adjacent(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces gives just these two pieces.

        It does unless two symbols that meet at the boundary merge before either is used up on its own side.
        """
        lefts, rights = self.edges(left), self.edges(right)
        if lefts is None or rights is None:
            return False
        lefts, rights, scores, i, j = lefts[1], rights[0], self.scores, 0, 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            score = scores.get(a + b)
            if score is not None and score > a_ends and score >= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends >= b_ends:
                i += 1
            else:
                j += 1

    def _follow(self, seen: str) -> tuple[str, list[tuple[str, int]]]:
        """The longest end of ``seen`` that begins a piece, and the pieces that end there with their lengths, longest first.

        The last character always counts as a piece.
        """
        while len(seen) > 1 and seen not in self.beginnings:
            seen = seen[1:]
        ends = [seen[i:] for i in range(len(seen))]
        return seen, [(end, len(end)) for end in ends if end in self.ids or len(end) == 1]

    def _id_bytes(self, piece: str) -> bytes:
        """32-bit ids of one piece; a character that is none is spelt in bytes."""
        found = self.ids.get(piece)
        return array("i", [self.byte_ids[b] for b in piece.encode()] if found is None else [found]).tobytes()

    def search(self, text: str):
        """Yield the pieces of ``text`` in order, each as soon as it is final."""
        last = [""]  # for each boundary of the window, the piece that ends there
        adjacent, follow, seen, room = self.adjacent, self.follow, "", 5 * self.longest
        for character in text:
            seen, pieces = follow[seen + character]
            # One piece always fits, as every beginning of a text has an encoding.
            for piece, length in pieces:
                before = last[-length]
                if not before or adjacent[before, piece]:
                    last.append(piece)
                    break
            if len(last) > room:
                common = self._common_boundary(last)
                yield from self._path(last, common)
                last = last[common:]
                room = 2 * len(last) + 4 * self.longest
        yield from self._path(last, len(last) - 1)

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        """The pieces from the start of the window to the boundary ``end``."""
        path = []
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _common_boundary(self, last: list[str]) -> int:
        """The latest boundary on the paths to all boundaries from which a piece can still go on."""
        open_ends = set(range(len(last) - self.longest, len(last)))
        while len(open_ends) > 1:
            latest = max(open_ends)
            open_ends.remove(latest)
            open_ends.add(latest - len(last[latest]))
        return open_ends.pop()

    def _word(self, word: str) -> bytes:
        """32-bit ids of ``word``."""
        if word in self.ids:
            return self.id_bytes[word]
        if self.feed_alone and "\n" in word:
            # Words joined by a line feed seldom come again, but each of them does.
            first, *others = word.split("\n")
            return self.id_bytes["\n"].join([self.words[first[1:]] if first[:1] == BLANK else self.bare[first], *map(self.bare.__getitem__, others)])
        return b"".join(map(self.id_bytes.__getitem__, self.search(word)))

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text, with the model's leading blank."""
        if not text:
            return np.empty(0, np.int32)
        marked = BLANK + text.replace(" ", BLANK)
        words = [w[1:] for w in WORD_START.split(marked)] if BLANK + BLANK in marked else marked[1:].split(BLANK)
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; each byte that is not UTF-8 becomes a replacement character."""
        raw = b"".join(map(self.raw.__getitem__, ids.tolist()))
        try:
            text = raw.decode()
        except UnicodeDecodeError:
            text = NO_CHARACTER.sub("\ufffd", raw.decode("utf-8", "surrogateescape"))
        # Only a piece's blank is the model's own; a first blank spelt as a byte belongs to the text.
        return text if ids[:1].tolist() == [self.byte_ids.get(32)] else text.removeprefix(" ")


@functools.lru_cache(maxsize=2)
def vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


def _id_lists(texts: list[np.ndarray | None]) -> pa.Array:
    """Ids of texts as one Arrow array; None stays NULL."""
    ends = np.cumsum([0] + [0 if ids is None else len(ids) for ids in texts], dtype=np.int32)
    flat = np.concatenate([np.empty(0, np.int32), *(ids for ids in texts if ids is not None)])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=pa.array([ids is None for ids in texts], pa.bool_()))


def piece_functions(spark: SparkSession, model_path: str) -> tuple[Callable[[Column], Column], ...]:
    """(encode, decode, encode_checked): column functions from text to an array of ids, and back.

    ``encode_checked`` gives the ids and whether decoding them gives the text
    back, both in one Python worker, so no ids travel to a second one.

    NULL texts and NULL arrays stay NULL; an empty text has no ids. Ids equal
    those of the sentencepiece library for BPE models with byte fallback and
    identity normalisation.
    """
    with open(model_path, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encode_one = vocabulary(shared.value).encode
        return _id_lists([encode_one(t.as_py()) if t.is_valid else None for t in texts])

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        decode_one = vocabulary(shared.value).decode
        return pa.array([None if not i.is_valid else decode_one(i.values.to_numpy(zero_copy_only=False)) for i in ids], pa.string())

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def encode_checked(texts: pa.Array) -> pa.Array:
        pieces, ids, same = vocabulary(shared.value), [], []
        for text in texts:
            text = text.as_py()
            ids.append(None if text is None else pieces.encode(text))
            same.append(text is None or pieces.decode(ids[-1]) == text)
        return pa.StructArray.from_arrays([_id_lists(ids), pa.array(same, pa.bool_())], ["ids", "round_trip"])

    # Not deterministic to the planner, so that no text is encoded again for each use of its ids.
    return encode.asNondeterministic(), decode.asNondeterministic(), encode_checked.asNondeterministic()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents, and whether decoding them gives the text back."""
    _, _, encode_checked = piece_functions(spark, tokenizer_file("piece_bpe_32k.model"))
    encoded = table(spark, folder, "documents").select("doc_id", encode_checked("text").alias("encoded"))
    n_pieces = F.when(F.col("encoded.ids").isNull(), 0).otherwise(F.size("encoded.ids"))
    return encoded.select("doc_id", n_pieces.alias("n_pieces"), "encoded.ids", "encoded.round_trip")

"""Chat conversations as training text, with a loss mask, built from Spark expressions only.

A conversation's turns are sorted, neighbouring turns of one role are merged into one
block, and the blocks are written between control strings:

    <|im_start|>assistant
    first text<|im_sep|>second text<|im_end|>

All control strings begin with ``<|``. Inside texts and roles a backslash is
put between the two characters (and one more where backslashes already stand
there), so texts can never forge a turn and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import table

START, END, SEPARATOR, NEW_LINE = "<|im_start|>", "<|im_end|>", "<|im_sep|>", "<|nl|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _block_segments(block: Column, trained_role: str) -> Column:
    """Segments of one block: its header, its texts with separators between, its end."""
    no = F.lit(False)
    trained = block[0]["role"] == trained_role
    header = F.concat(F.lit(START), F.replace(escaped(block[0]["role"]), F.lit("\n"), F.lit(NEW_LINE)), F.lit("\n"))
    texts = F.transform(block, lambda t, i: F.array(_segment(F.when(i == 0, header).otherwise(F.lit(SEPARATOR)), no), _segment(escaped(t["text"]), trained)))
    return F.concat(F.flatten(texts), F.array(_segment(F.lit(END + "\n"), no)))


def _blocks(turns: Column) -> Column:
    """Runs of neighbouring turns with one role, each as an array of turns."""
    starts = F.filter(F.sequence(F.lit(1), F.size(turns)), lambda i: (i == 1) | (turns[i - 1]["role"] != turns[F.greatest(i - 2, F.lit(0))]["role"]))

    def cut(bounds: Column) -> Column:
        return F.transform(F.slice(bounds, 1, F.size(bounds) - 1), lambda start, k: F.slice(turns, start, bounds[k + 1] - start))

    return F.transform(F.array(F.concat(starts, F.array(F.size(turns) + 1))), cut)[0]


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, segments) for every conversation in (conv_id, turn, role, text) rows.

    Joined in order, the ``text`` of the segments is the formatted
    conversation. ``loss`` marks the segments to train on: the texts of
    ``trained_role``. Turns are ordered by number, then role and text, NULLs
    first; repeated rows are turns of their own. NULL roles and texts count as
    empty, rows with a NULL conv_id form one conversation, an empty table
    gives no rows, and other columns are not read.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    collected = turns.groupBy("conv_id").agg(F.collect_list(F.struct("turn", role, text)).alias("turns"))

    def segments(sorted_turns: Column) -> Column:
        return F.flatten(F.transform(_blocks(sorted_turns), lambda block: _block_segments(block, trained_role)))

    # The array of one element binds the sorted turns, so they are sorted once.
    return collected.select("conv_id", F.transform(F.array(F.sort_array("turns")), segments)[0].alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_conversation(formatted: str) -> Column:
    """Turns (role, text) read back from a formatted conversation."""

    def turns(block: Column) -> Column:
        raw_role = F.substring_index(block, "\n", 1)
        role = unescaped(F.replace(raw_role, F.lit(NEW_LINE), F.lit("\n")))
        body = F.split(F.substr(block, F.char_length(raw_role) + 2), r"<\|im_end\|>")[0]
        parts = F.array(F.struct(role.alias("role"), F.split(body, r"<\|im_sep\|>").alias("texts")))
        return F.transform(parts, lambda p: F.transform(p["texts"], lambda t: F.struct(p["role"], unescaped(t).alias("text"))))[0]

    blocks = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader gets back from each formatted conversation, as counts and digests."""
    formatted = format_conversations(turns).withColumn("formatted", formatted_text())
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    read = formatted.select("conv_id", parse_conversation("formatted").alias("turns"), F.array_join(loss, "").alias("loss"), F.char_length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def conversation_training_text(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations as training text with their loss segments."""
    return format_conversations(table(spark, folder, "conversations")).withColumn("formatted", formatted_text())

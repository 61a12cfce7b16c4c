"""Removal of lines that already occurred, exactly or with one character changed.

Everything runs on Spark expressions. Exact repeats are found by a 128-bit
digest. Near repeats are found by deletion neighbourhoods: a line emits one
hashed key for each way to take out one character, and one for each gap where a
character could be missing. Lines with an equal key differ in that one place
only, so all lines of a key are near repeats of its earliest one, however many
there are, and no pairs within a key are built.

The keys are linear in a line's length, because each is the exclusive or of two
running hashes: characters before the place, numbered from the start, and those after
it, numbered from the end. Only lines that can have a near repeat emit any: one
edit leaves the first or the second half of a line untouched, so lines that
share neither half with a line of a fitting length are left out first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.common import digest_pair, saved, shuffle_partitions, small_or_shuffled, table

LINE = ["h1", "h2"]
PLACE = ["id", "text_key", "pos"]
HALVES = ["left_same", "right_same", "left_longer", "right_longer"]


def _half_keys() -> list[Column]:
    """Hashes of either half of a line, for pairs as long as it is and for pairs one character longer."""
    keys = []
    for longer in (0, 1):
        length = F.col("n") + longer
        half = F.floor(length / 2).cast("int")
        for side, part in ((0, F.left("line", half)), (1, F.right("line", length - half - 1))):
            keys.append(F.xxhash64(F.lit(side), length, part).alias(HALVES[2 * longer + side]))
    return keys


def _lines(documents: DataFrame) -> DataFrame:
    """One row per line that is not blank: its digest, place, length and half keys."""
    line = documents.select("id", "text_key", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    written = line.where(F.col("line").rlike(r"\S")).withColumn("n", F.char_length("line"))
    h1, h2 = digest_pair(F.col("line"))
    return written.select(h1.alias("h1"), h2.alias("h2"), *PLACE, "n", *_half_keys())


def _with_possible_partner(distinct: DataFrame) -> DataFrame:
    """Lines that share a half with another line; ``near`` lists the pair lengths and halves."""
    halves = distinct.select(*PLACE, "n", F.posexplode(F.array(*HALVES)).alias("k", "half"))
    shared = saved(halves.groupBy("half").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1").select("half"))
    found = halves.join(small_or_shuffled(shared), "half", "left_semi")
    near = F.struct((F.col("n") + F.floor(F.col("k") / 2)).cast("int").alias("length"), (F.col("k") % 2).alias("side"))
    return found.groupBy(*PLACE).agg(F.collect_set(near).alias("near"))


def _variant_keys(lines: DataFrame) -> DataFrame:
    """(first, v1, v2): the deletion neighbourhood of each line, where its edit can lie."""
    chars = lines.select("first", "near", F.posexplode(F.concat(F.split("line", ""), F.array(F.lit("")))).alias("i", "c"), F.char_length("line").alias("n"))
    inside = F.col("i") < F.col("n")  # the last row stands for the gap after the line
    hashed = chars.withColumn("ahead", F.when(inside, F.xxhash64("i", "c")).otherwise(0)).withColumn(
        "behind", F.when(inside, F.xxhash64(F.lit("end"), F.col("n") - F.col("i"), "c")).otherwise(0)
    )
    line = Window.partitionBy("first").orderBy("i")
    up_to = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.bit_xor("ahead").over(up_to).bitwiseXOR(F.col("ahead"))
    after = F.bit_xor("behind").over(whole).bitwiseXOR(F.bit_xor("behind").over(up_to))
    placed = hashed.withColumn("rest", before.bitwiseXOR(after))
    taken_out = F.struct(F.col("n").alias("length"), "i", "rest")
    gap = F.struct((F.col("n") + 1).alias("length"), "i", F.col("rest").bitwiseXOR(F.col("behind")).alias("rest"))
    variants = placed.select("first", "near", F.explode(F.array(taken_out, gap)).alias("v"))
    length, i = F.col("v.length"), F.col("v.i")
    half = F.floor(length / 2)
    fits = F.exists("near", lambda m: (m["length"] == length) & F.when(m["side"] == 0, i >= half).otherwise(i <= half))
    v1, v2 = digest_pair(length, i, F.col("v.rest"))
    return variants.where((i < length) & fits).select("first", v1.alias("v1"), v2.alias("v2"), F.struct(length.alias("length"), i.alias("i")).alias("edit"))


def _around(line: str, edit: str) -> Column:
    """The parts of ``line`` before and after the place of ``edit``, where a line as long as the edit's length loses one character."""
    i, own = F.col(edit)["i"], (F.char_length(line) == F.col(edit)["length"]).cast("int")
    return F.struct(F.left(line, i), F.substring(line, i + own + 1, F.char_length(line)))


def _near_repeats(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """``first`` of every distinct line that is one edit away from an earlier line."""
    wanted = _with_possible_partner(distinct).groupBy(F.col("id").alias("wanted_id"), F.col("text_key").alias("wanted_key")).agg(F.collect_list(F.struct("pos", "near")).alias("wanted"))
    same_row = F.col("id").eqNullSafe(F.col("wanted_id")) & (F.col("text_key") == F.col("wanted_key"))
    texts = documents.join(small_or_shuffled(saved(wanted), "size(wanted)"), same_row)

    def pick(d: Column) -> Column:
        return F.transform(d["wanted"], lambda w: F.struct(w["pos"].alias("pos"), w["near"].alias("near"), d["lines"][w["pos"]].alias("line")))

    # The array of one struct makes Spark split the text once, not once per line.
    found = F.transform(F.array(F.struct(F.split("text", "\n").alias("lines"), "wanted")), pick)[0]
    opened = texts.select("id", "text_key", F.explode(found).alias("f")).select(F.struct("id", "text_key", "f.pos").alias("first"), "f.near", "f.line")
    # Lines are dealt out before their characters are, so that characters need no shuffle.
    lines = saved(opened.dropDuplicates(["first"]))
    variants = _variant_keys(lines.repartition(shuffle_partitions(documents.sparkSession), "first"))
    earliest = variants.groupBy("v1", "v2").agg(F.min("first").alias("keeper"), F.max("first").alias("last")).where("keeper < last").drop("last")
    links = variants.join(earliest, ["v1", "v2"]).where("keeper < first").groupBy("first", "keeper").agg(F.min("edit").alias("edit"))
    later = links.join(lines.select("first", "line"), "first")
    keepers = lines.select(F.col("first").alias("keeper"), F.col("line").alias("kept_line"))
    # Keys are hashes, so the lines themselves are compared around the edit.
    return later.join(keepers, "keeper").where(_around("line", "edit") == _around("kept_line", "edit")).select("first").distinct()


def _without_cuts(min_chars: int) -> Column:
    """(text, dropped) of a row with ``text``, ``cut`` (places of longer repeated lines) and ``short`` (of shorter ones)."""

    def split(d: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(d["lines"]) - 1), d["cut"])
        return F.struct(d["lines"].alias("lines"), left.alias("left"), F.array_except(left, d["short"]).alias("new"))

    def judge(d: Column) -> Column:
        written = F.exists(d["new"], lambda i: d["lines"][i].rlike(r"\S"))
        longer = F.exists(d["left"], lambda i: (F.char_length(d["lines"][i]) >= min_chars) & d["lines"][i].rlike(r"\S"))
        only_scraps = (F.size("cut") > 0) & ~longer
        stays = F.when(~written, F.array().cast("array<int>")).when(only_scraps, d["new"]).otherwise(d["left"])
        dropped = F.size("cut") + F.when(~written | only_scraps, F.size("short")).otherwise(0)
        return F.struct(F.array_join(F.transform(stays, lambda i: d["lines"][i]), "\n").alias("text"), dropped.alias("dropped"))

    # Arrays of one struct make Spark work out each part once, not once per line.
    return F.transform(F.transform(F.array(F.struct(F.split("text", "\n").alias("lines"), "cut", "short")), split), judge)[0]


def drop_repeated_lines(documents: DataFrame, min_chars: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with repeated lines taken out of their texts, and ``dropped_lines`` added.

    A line goes when the same line, or one a single character edit away,
    stands earlier: in a row with a smaller id (NULL first), or higher up in
    the same text. Lines under ``min_chars`` characters are common in new texts
    too. They go only when the very same line stands earlier, and only from a
    text that lost all its longer lines or has no new line at all. So a copy
    goes whole: its text is then empty. Blank lines stay in all other texts and
    are not counted.
    All rows and columns are kept; a column already named ``dropped_lines`` is
    replaced. NULL and empty texts stay as they are, rows equal in id and text
    come out alike, and an empty table gives no rows.
    """
    wrapped = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "dropped_lines")).alias("row"))
    keyed = wrapped.select("row", F.col(f"row.`{id_column}`").alias("id"), F.col(f"row.`{text_column}`").alias("text")).withColumn("text_key", F.xxhash64("text"))
    lines = _lines(keyed)
    # Fields after the place are the same for all copies of a line and ride along in its minimum.
    first = lines.groupBy(*LINE).agg(F.min(F.struct(*PLACE, "n", *HALVES)).alias("first"))
    distinct = saved(first.select(*LINE, "first.*"))
    place = F.struct(*PLACE)
    long_enough = F.col("n") >= min_chars
    exact = lines.select(*LINE, place.alias("first"), long_enough.alias("long")).join(distinct.select(*LINE, place.alias("kept")), LINE).where("first <> kept").select("first", "long")
    near = _near_repeats(keyed.select("id", "text_key", "text"), distinct.where(long_enough)).withColumn("long", F.lit(True))
    places = [F.collect_set(F.when(F.col("long") == long, F.col("first.pos"))).alias(name) for name, long in (("cut", True), ("short", False))]
    cuts = exact.unionByName(near).groupBy(F.col("first.id").alias("cut_id"), F.col("first.text_key").alias("cut_key")).agg(*places)
    dropped = small_or_shuffled(saved(cuts), "size(cut) + size(short)", 2_000_000)
    joined = keyed.join(dropped, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("text_key") == F.col("cut_key")), "left")
    same = F.struct("text", F.lit(0).alias("dropped"))
    done = joined.select("row", F.when(F.col("cut").isNull(), same).otherwise(_without_cuts(min_chars)).alias("rest"))
    columns = [F.col("rest.text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in documents.columns if c != "dropped_lines"]
    return done.select(*columns, F.col("rest.dropped").alias("dropped_lines"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that an earlier document, or the same one, already has."""
    return drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))

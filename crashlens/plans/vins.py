"""Vehicle identification numbers: their check character, and the vehicle meant by a mistyped one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.labels import valid_vin

#: Values of the letters that may occur, and the weights of the 17 places.
LETTERS, LETTER_VALUES = "ABCDEFGHJKLMNPRSTUVWXYZ", "12345678123457923456789"
WEIGHTS = (8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2)
PLACE_GROUPS = 4


def sound_vin(vin: str | Column = "vin") -> Column:
    """Whether a VIN has 17 valid characters, of which the ninth is the right check character; false for NULL."""
    text = F.col(vin) if isinstance(vin, str) else vin
    digits = F.translate(text, LETTERS, LETTER_VALUES)
    total = sum(F.substring(digits, i, 1).try_cast("int") * weight for i, weight in enumerate(WEIGHTS, 1))
    check = F.when(total % 11 == 10, "X").otherwise((total % 11).cast("string"))
    return F.coalesce(valid_vin(text) & (F.substring(text, 9, 1) == check), F.lit(False))


def mistyped_vins(vins: DataFrame) -> DataFrame:
    """Values of ``vins`` (vin) that aren't sound but one character away from a sound one, with the VIN they stand for.

    ``candidates`` counts the sound VINs so near; ``intended_vin`` is NULL if there are several.
    The places are dealt into a few groups. Two values that differ in one place
    are equal outside its group, so they are joined on a hash of the rest and then
    compared. Neighbouring places go to different groups, so that no rest leaves
    out a whole maker's code or serial number, and few values share one.
    """
    listed = vins.where(F.char_length("vin") == len(WEIGHTS)).select("vin").distinct().withColumn("sound", sound_vin())
    rests = [F.xxhash64(F.lit(g), *(F.substring("vin", i + 1, 1) for i in range(len(WEIGHTS)) if i % PLACE_GROUPS != g)) for g in range(PLACE_GROUPS)]
    wrong = listed.where("NOT sound").select("vin", F.explode(F.array(*rests)).alias("rest"))
    near = listed.where("sound").select(F.col("vin").alias("meant"), F.explode(F.array(*rests)).alias("rest"))
    # Both have the same length, so one edit is one other character.
    pairs = wrong.join(near, "rest").where(F.levenshtein("vin", "meant", 1) == 1).select("vin", "meant").distinct()
    return pairs.groupBy("vin").agg(F.count("*").alias("candidates"), F.min("meant").alias("meant")).select(
        "vin", "candidates", F.when(F.col("candidates") == 1, F.col("meant")).alias("intended_vin")
    )

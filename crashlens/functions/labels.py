"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed into scans where Spark can.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens import schema as S


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_of(predicates: list[Column]) -> Column:
    """OR of predicates; TRUE OR NULL is TRUE, so one NULL operand does not veto."""
    return reduce(lambda a, b: a | b, predicates)


def all_of(predicates: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, predicates)


def contains_text(c: str | Column, text: str) -> Column:
    """Case-sensitive literal substring test; NULL for a NULL value."""
    return col(c).contains(text)


def contains_any(cols: list[str], text: str) -> Column:
    """``text`` appears, case-sensitively, in at least one of ``cols``."""
    return any_of([contains_text(c, text) for c in cols])


def contains_ignore_case(c: str | Column, text: str) -> Column:
    return F.lower(col(c)).contains(text.lower())


def contains_any_ignore_case(cols: list[str], text: str) -> Column:
    return any_of([contains_ignore_case(c, text) for c in cols])


def is_int32_text(c: str | Column) -> Column:
    """The value reads as a 32-bit integer: optional sign, digits, outer blanks."""
    value = col(c)
    return value.rlike(r"^\s*[+-]?[0-9]+\s*$") & F.trim(value).try_cast("int").isNotNull()


def is_whole_number_text(c: str | Column) -> Column:
    """The value is a whole number of any size: optional sign, digits, outer blanks."""
    return col(c).rlike(r"^\s*[+-]?[0-9]+\s*$")


def non_numeric_code(c: str | Column) -> Column:
    """TRUE when a code is NULL or does not read as a 32-bit integer."""
    value = col(c)
    return value.isNull() | ~is_int32_text(value)


def valid_licence(c: str | Column = "drvr_lic_type_id") -> Column:
    return col(c).isin(*S.VALID_LICENCE_TYPES)


def severe_damage_text(c: str | Column) -> Column:
    """Damage scale above level 4 in plain text order, sentinels excluded.

    Text order is deliberate: it is how the standard rule compares, so
    'UNKNOWN' passes and 'DAMAGED 10' does not.
    """
    value = col(c)
    return (value > F.lit(S.DAMAGE_SCALE_FLOOR)) & ~value.isin(*S.DAMAGE_SCALE_SENTINELS)


def severe_damage_any_text(cols: tuple[str, ...] = ("veh_dmag_scl_1_id", "veh_dmag_scl_2_id")) -> Column:
    return any_of([severe_damage_text(c) for c in cols])


def damage_level(c: str | Column) -> Column:
    """Whole number right after 'DAMAGED ' at the start of a scale value, else NULL."""
    digits = F.regexp_extract(col(c), r"^DAMAGED ([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def valid_vin(c: str | Column = "vin") -> Column:
    """17 characters, each a digit or an upper-case letter other than I, O and Q."""
    value = col(c)
    return (F.length(value) == 17) & value.rlike(r"^[A-HJ-NPR-Z0-9]{17}$")


def plain_zip(c: str | Column = "drvr_zip") -> Column:
    """Exactly five characters 0-9."""
    value = col(c)
    return (F.length(value) == 5) & value.rlike(r"^[0-9]{5}$")


def normalised_label(c: str | Column) -> Column:
    """Outer Unicode white space removed and letters upper-cased."""
    stripped = F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")
    return F.upper(stripped)


def casualties(tot: str = "tot_injry_cnt", deaths: str = "death_cnt") -> Column:
    """Injuries plus deaths as a long; NULL when either is NULL."""
    return col(tot).cast("long") + col(deaths).cast("long")

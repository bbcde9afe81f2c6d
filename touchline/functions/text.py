"""Column expressions that parse the landing zone's text fields.

All of them are built from ``pyspark.sql.functions``, so they run inside whole-stage codegen. The
parsers return a value column plus, where a load must divert bad rows, a "does not parse" flag:
with ANSI mode on, a plain ``cast`` stops the job, so rows that must be diverted go through
``try_cast`` / ``try_to_date`` behind a shape check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes a staged field must have before it is converted.
INTEGER_TEXT = r"^-?[0-9]+$"
DIGITS_TEXT = r"^[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
CLOCK_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


@dataclass(frozen=True)
class Parsed:
    """A parsed field: its typed value and whether a non-empty input failed to convert."""

    value: Column
    bad: Column


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    c = _text(c)
    return c.isNull() | (F.trim(c) == "")


def parse_integer(c: Column | str, dtype: str = "bigint", empty_as_zero: bool = True) -> Parsed:
    """Trimmed text of an optional minus and digits as ``dtype``; an empty field is 0 (or NULL).

    A value that has the right shape but overflows ``dtype`` does not parse either.
    """
    c = _text(c)
    t = F.trim(c)
    blank = is_blank(c)
    value = (
        F.when(blank, F.lit(0 if empty_as_zero else None).cast(dtype))
        .when(t.rlike(INTEGER_TEXT), t.try_cast(dtype))
        .otherwise(F.lit(None).cast(dtype))
    )
    return Parsed(value, ~blank & value.isNull())


def parse_decimal(c: Column | str) -> Parsed:
    """Trimmed decimal text as double; an empty field is NULL."""
    c = _text(c)
    t = F.trim(c)
    blank = is_blank(c)
    value = F.when(~blank & t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return Parsed(value, ~blank & value.isNull())


def parse_iso_date(c: Column | str) -> Parsed:
    """Trimmed ``YYYY-MM-DD`` text as a date; an empty field is NULL, other layouts fail."""
    c = _text(c)
    t = F.trim(c)
    blank = is_blank(c)
    value = F.when(~blank & t.rlike(ISO_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))
    return Parsed(value, ~blank & value.isNull())


def parse_clock(c: Column | str) -> Parsed:
    """Trimmed ``HH:mm:ss`` text, kept as text; an empty field is NULL."""
    c = _text(c)
    t = F.trim(c)
    blank = is_blank(c)
    value = F.when(~blank & t.rlike(CLOCK_TEXT), t)
    return Parsed(value, ~blank & value.isNull())


def parse_flag(c: Column | str, true_text: str = "1", false_text: str = "0") -> Parsed:
    """Trimmed ``1`` / ``0`` text as a boolean; an empty field is NULL, anything else fails."""
    c = _text(c)
    t = F.trim(c)
    blank = is_blank(c)
    value = F.when(t == true_text, F.lit(True)).when(t == false_text, F.lit(False))
    return Parsed(value, ~blank & value.isNull())


def percent_by_suffix(c: Column | str, trim: bool = True, signed: bool = True) -> Parsed:
    """Possession text such as ``55%`` read by dropping its last character.

    With ``trim`` the field is trimmed first (the load's rule); without it, a leading space makes
    the value unreadable (the raw rule). An empty field is NULL.
    """
    c = _text(c)
    t = F.trim(c) if trim else c
    blank = is_blank(c) if trim else (c.isNull() | (c == ""))
    rest = F.substring(t, F.lit(1), F.length(t) - 1)
    shape = INTEGER_TEXT if signed else DIGITS_TEXT
    value = F.when(~blank & rest.rlike(shape), rest.try_cast("int"))
    return Parsed(value, ~blank & value.isNull())


def percent_by_prefix(c: Column | str) -> Column:
    """Possession read from its first two characters, as an unsigned byte (``5%`` fails)."""
    head = F.substring(_text(c), 1, 2)
    return F.when(head.rlike(r"^[0-9]{2}$"), head.cast("int"))


def first_chars(c: Column | str, n: int) -> Column:
    return F.substring(_text(c), 1, n)


def height_cm(c: Column | str) -> Column:
    """Height in centimetres from the first three characters of text such as ``183cm``."""
    head = first_chars(c, 3)
    return F.when(head.rlike(r"^[0-9]{3}$"), head.cast("int"))


def split_first_space(c: Column | str) -> tuple[Column, Column]:
    """(before, after) the first space; ``after`` is NULL when there is no space."""
    c = _text(c)
    pos = F.instr(c, " ")
    before = F.when(pos > 0, F.substring(c, F.lit(1), pos - 1)).otherwise(c)
    after = F.when(pos > 0, F.substring(c, pos + 1, F.length(c)))
    return before, after


def player_name_parts(c: Column | str) -> tuple[Column, Column]:
    """(given name, surname) of a player's full name.

    Split at the first space; the surname keeps everything after it untrimmed. A lone name, or
    one whose rest is empty, becomes the surname and the given name is ``''``.
    """
    before, after = split_first_space(c)
    lone = after.isNull() | (after == "")
    given = F.when(_text(c).isNull(), F.lit(None)).when(lone, F.lit("")).otherwise(before)
    surname = F.when(lone, before).otherwise(after)
    return given, surname


def kickoff_local(c: Column | str) -> Column:
    """Kickoff text with a zone offset as the local wall clock (``timestamp_ntz``), no shift."""
    return _text(c).try_cast("timestamp_ntz")


def kickoff_date(c: Column | str) -> Column:
    return F.to_date(kickoff_local(c))


def kickoff_time(c: Column | str) -> Column:
    # From the text: formatting a zoneless timestamp would pass through the session's zone.
    return F.substring(kickoff_local(c).cast("string"), 12, 8)


def utc_offset_seconds(c: Column | str) -> Column:
    """Seconds east of UTC of a trailing ``+hh:mm`` / ``-hh:mm`` offset; ``Z`` or none is 0."""
    c = _text(c)
    sign = F.regexp_extract(c, r"([+-])([0-9]{2}):?([0-9]{2})$", 1)
    hours = F.regexp_extract(c, r"([+-])([0-9]{2}):?([0-9]{2})$", 2)
    minutes = F.regexp_extract(c, r"([+-])([0-9]{2}):?([0-9]{2})$", 3)
    secs = (F.coalesce(hours.try_cast("int"), F.lit(0)) * 3600) + (
        F.coalesce(minutes.try_cast("int"), F.lit(0)) * 60
    )
    return F.when(sign == "-", -secs).otherwise(secs)


def char_length(c: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    return F.char_length(_text(c))

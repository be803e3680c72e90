"""Column expressions that validate and convert decimal text.

Ids are 64-bit: a run of ASCII digits is a valid id only when its value is at
most 9223372036854775807. Validation is a regular expression on ASCII digits
(Java's ``[0-9]`` never matches Arabic-Indic or full-width digits) followed by
``try_cast``, which yields null on overflow instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = "[0-9]+"


def strip_bom_and_cr(line: Column) -> Column:
    """Drop one leading U+FEFF and one trailing carriage return."""
    no_bom = F.regexp_replace(line, "^\\uFEFF", "")
    return F.regexp_replace(no_bom, "\\r\\z", "")


def trim_blanks(line: Column) -> Column:
    """Trim spaces, tabs and carriage returns at both ends."""
    return F.regexp_replace(line, "^[ \\t\\r]+|[ \\t\\r]+\\z", "")


def is_blank(text: Column) -> Column:
    """Empty, or spaces and tabs only."""
    return F.regexp_like(text, F.lit("^[ \\t]*\\z"))


def to_id(digits: Column) -> Column:
    """ASCII digits to bigint; null when the value exceeds 64 bits."""
    return digits.try_cast("bigint")

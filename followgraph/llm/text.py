"""Column expressions the text operators share.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def whole(text: str | Column) -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a non-null text, in order."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_RUN))


def word_count(text: str | Column) -> Column:
    return F.size(words(whole(text))).cast("long")


def one_spaced(text: str | Column) -> Column:
    """The text with every run of white space replaced by one space.

    The pattern skips runs that are a single space already.
    """
    return F.regexp_replace(whole(text), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def columns_of(df: DataFrame, *replaced: str) -> list[Column]:
    """The columns of ``df`` by quoted name, without those an operator writes anew."""
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in {r.lower() for r in replaced}]

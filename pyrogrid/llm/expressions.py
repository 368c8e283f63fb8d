"""Column expressions over whole texts that several native operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` or lambdas in it refer to it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    return F.translate(text, _UPPER, _LOWER)


def words(text: Column, separators: str) -> Column:
    """The runs of ``text`` without characters of the class ``separators``; null has none."""
    found = F.split(F.coalesce(text, F.lit("")), f"[{separators}]+")
    return F.filter(found, lambda word: word != "")


#: White space, and all ASCII characters but letters and digits, as character classes.
SPACE = r"\x20\x09-\x0D"
NOT_ALPHANUMERIC = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

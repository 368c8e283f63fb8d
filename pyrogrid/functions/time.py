"""Acquisition-time normalisation and detection timestamps.

Each helper is written so that its input is referenced as few times as possible:
Catalyst inlines projected expressions into every use (and into filters pushed
below them), so repeated references multiply generated code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrogrid.functions.text import strip_ws

# Text values that mean "no time was recorded".
MISSING_TIME_TEXT = ["", "nan", "NaN", "None"]

# A normalised time that reads as 'HH:mm' on a 24-hour clock.
VALID_HH_MM = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"
# The same without a colon; minutes may have further leading zeros.
VALID_HHMM = r"^([01][0-9]|2[0-3])0*[0-5]?[0-9]$"
# A day as nearly every row has it; whether it is in the calendar is left to the cast.
PLAIN_DAY = r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"


def zfill(c: Column, width: int) -> Column:
    """Left-pad with '0' to ``width`` characters; longer text stays whole (Python's zfill)."""
    return F.lpad(c, F.greatest(F.lit(width), F.length(c)), F.lit("0"))


def _cleaned_time(t: Column) -> Column:
    """A stripped raw time as ``first:second`` part, zero-filled, or as its mere digits; NULL for none."""
    first = F.substring_index(t, ":", 1)
    second = F.substring_index(F.substring_index(t, ":", 2), ":", -1)
    return (F.when(t.isin(*MISSING_TIME_TEXT), F.lit(None).cast("string"))
            .when(t.contains(":"), F.concat(zfill(first, 2), F.lit(":"), zfill(second, 2)))
            .otherwise(F.regexp_replace(F.substring_index(t, ".", 1), "[^0-9]", "")))


def _filled_digits(t: Column) -> Column:
    return F.when(t.contains(":"), t).when(t != "", zfill(t, 4))


def _split_digits(t: Column) -> Column:
    parts = F.concat(F.substring(t, 1, 2), F.lit(":"), F.substring(t, 3, 1 << 30))
    return F.when(t.contains(":"), t).when(t.rlike(VALID_HHMM), parts)


# The steps of normalising a time; each uses the text of the one before several times.
_TIME_STEPS = [strip_ws, _cleaned_time, _filled_digits, _split_digits]


def normalize_acq_time(c: Column | str) -> Column:
    """A raw acquisition time as ``HH:MM`` text, or NULL.

    * Empty, 'nan', 'NaN', 'None' or NULL (after trimming) give NULL.
    * With a colon, the first two parts are zero-filled to two characters and
      joined; there is no range check, so ``24:00`` stays ``24:00``.
    * Otherwise the text is cut at the first dot, reduced to its digits 0-9
      (none gives NULL), zero-filled to four characters and split after two;
      hours must be 0-23 and minutes 0-59 as integers.
    """
    return reduce(lambda t, step: step(t), _TIME_STEPS, c)


def with_acq_time_norm(df: DataFrame, src: str = "acq_time", out: str = "acq_time_norm") -> DataFrame:
    """Add ``out``, the normalised form of the raw acquisition time ``src``.

    Every step is a projection of its own: as one expression, the steps would repeat each other so often
    that the generated code is too long for the JVM to compile, and cleaning takes several times as long.
    """
    df = df.withColumn(out, _TIME_STEPS[0](src))
    for step in _TIME_STEPS[1:]:
        df = df.withColumn(out, step(F.col(out)))
    return df


def detection_timestamp(acq_date: Column | str, acq_time_norm: Column | str) -> Column:
    """``yyyy-MM-dd`` and ``HH:mm`` read as a naive timestamp; NULL when either is invalid.

    The day is parsed strictly and cast to TIMESTAMP_NTZ (midnight, no time zone
    involved), then the minutes of the day are added, so the result never
    depends on the session time zone and never throws under ANSI mode. Plain days
    are cast, which gives the same several times faster than parsing by a format.
    """
    d = F.col(acq_date) if isinstance(acq_date, str) else acq_date
    t = F.col(acq_time_norm) if isinstance(acq_time_norm, str) else acq_time_norm
    day = F.when(d.rlike(PLAIN_DAY), d.try_cast("date")).otherwise(F.try_to_date(d, "yyyy-MM-dd")).cast("timestamp_ntz")
    minutes = F.when(t.rlike(VALID_HH_MM),
                     F.substring(t, 1, 2).cast("int") * 60 + F.substring(t, 4, 2).cast("int"))
    return F.timestamp_add("MINUTE", minutes, day)


def with_detection_timestamp(df: DataFrame, acq_date: str = "acq_date", acq_time_norm: str = "acq_time_norm",
                             out: str = "timestamp") -> DataFrame:
    """Add ``out``, the naive acquisition timestamp."""
    return df.withColumn(out, detection_timestamp(acq_date, acq_time_norm))

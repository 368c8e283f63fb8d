"""Text cleaning expressions that stay inside Spark's code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white-space characters, as matched by the regular expression class \s.
WHITESPACE_CHARS = " \t\n\r\x0b\x0c"
# White space around nothing but characters that a plain decimal number may contain.
DECIMAL_TEXT = r"^\s*[0-9+\-.eE]+\s*$"
# Nothing but such characters, white space and commas.
DECIMAL_TEXTS = r"^[0-9+\-.eE\s,]*\z"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, newline, CR, VT, FF).

    Spark's one-argument ``trim`` removes only spaces; the two-argument form
    takes the character set and is much cheaper than a regular expression.
    """
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE_CHARS))


def decimal_or_null(text: Column) -> Column:
    """A text read as a double when it is a plain decimal number, white space around it aside, else NULL.

    ``try_cast`` alone would accept ``NaN``, ``Infinity`` and suffixes such as
    ``1d``. Restricted to digits, signs, dots and exponent letters, the texts it
    accepts are exactly the decimal numbers (optional sign, fraction, exponent).
    It ignores white space by itself, so one look at the text does for both; trimming
    and translating it character by character takes twice as long.
    """
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def finite_or_null(v: Column) -> Column:
    """NaN and infinities (a decimal too large for a double) become NULL."""
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_double(c: Column | str) -> Column:
    """Read text as a finite double; anything else becomes NULL (single-column form)."""
    return finite_or_null(decimal_or_null(F.col(c) if isinstance(c, str) else c))


def with_parsed_doubles(df, columns: list[str]):
    """Replace text ``columns`` of ``df`` by finite doubles, one projection per step.

    Staging the projections lets Catalyst compute each number once instead
    of inlining it into every use, which keeps generated code small. The texts of a
    row are first looked at together: where all consist of what decimal numbers
    may contain, the cast alone decides.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    names = df.columns
    texts = F.concat_ws(",", *[F.col(c).cast("string") for c in present])
    df = df.withColumn("decimal_texts", texts.rlike(DECIMAL_TEXTS))
    step = df.select(*[F.when(F.col("decimal_texts") | F.col(c).rlike(DECIMAL_TEXT), F.col(c).try_cast("double")).alias(c)
                       if c in present else F.col(c) for c in names])
    return step.select(*[finite_or_null(F.col(c)).alias(c) if c in present else F.col(c) for c in names])

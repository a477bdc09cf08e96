"""Column expressions shared by the operators.

All are built-in Spark SQL expressions, so they stay inside whole-stage codegen. The
rounding helpers exist because Spark's ``round`` differs from the engines the figures are
defined against (half-even integers, half-up display values, double arithmetic for n places).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, time with optional fraction, optional zone.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
# A JSON number.
JSON_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$"
# A decimal number held inside a JSON string.
DECIMAL_TEXT = r"^-?\d+(\.\d+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: str | Column) -> Column:
    """Lenient ISO instant: text of another shape, or an impossible date, gives null."""
    c = col(c)
    return F.when(c.rlike(ISO_INSTANT), c.try_cast("timestamp"))


def interval_start(c: str | Column) -> Column:
    """Text before the first '/', or the whole text."""
    return F.split_part(col(c), F.lit("/"), F.lit(1))


def interval_end(c: str | Column) -> Column:
    """Text after the first '/', or the whole text when it has none."""
    c = col(c)
    return F.coalesce(after_first_slash(c), c)


def after_first_slash(c: str | Column) -> Column:
    """Text after the first '/'; null when the text holds none."""
    c = col(c)
    pos = F.instr(c, "/")
    return F.when(pos > 0, c.substr(pos + 1, F.length(c)))


def json_text(c: str | Column) -> Column:
    """Text of a JSON value: a string loses its quotes, JSON null is null, others stay as written."""
    c = col(c)
    quoted = c.rlike(r'^".*"$') & (F.length(c) >= 2)
    return (
        F.when(c.isNull() | (c == "null"), F.lit(None).cast("string"))
        .when(quoted, c.substr(F.lit(2), F.length(c) - 2))
        .otherwise(c)
    )


def json_number(c: str | Column) -> Column:
    """Number of a JSON value: a JSON number, or a string holding a whole decimal number."""
    c = col(c)
    quoted = c.rlike(r'^".*"$') & (F.length(c) >= 2)
    inner = c.substr(F.lit(2), F.length(c) - 2)
    return (
        F.when(c.rlike(JSON_NUMBER), c.try_cast("double"))
        .when(quoted & inner.rlike(DECIMAL_TEXT), inner.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def epoch_seconds(c: str | Column) -> Column:
    """Whole epoch seconds (floor), so a difference counts crossed second boundaries."""
    return F.unix_seconds(col(c))


def epoch_micros(c: str | Column) -> Column:
    return F.unix_micros(col(c))


def round_n(c: str | Column, n: int) -> Column:
    """Round to n places as double arithmetic: scale, round half away from zero, unscale."""
    scale = float(10**n)
    return F.round(col(c) * F.lit(scale), 0) / F.lit(scale)


def half_even(c: str | Column) -> Column:
    """Nearest integer, halves to even (2.5 gives 2)."""
    return F.rint(col(c))


def half_up(c: str | Column) -> Column:
    """Nearest integer, halves up toward +infinity (2.5 gives 3, -2.5 gives -2)."""
    return F.floor(col(c) + F.lit(0.5))


def first_nonempty(props: str | Column, keys) -> Column:
    """First property among keys whose value is neither absent nor empty text."""
    props = col(props)
    return F.coalesce(*[F.nullif(F.try_element_at(props, F.lit(k)), F.lit("")) for k in keys])

"""Column expressions used across the library.

All of them compile to built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Text accepted as a decimal number after trimming: optional sign, digits with
# an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stable_hash(value: str | Column, seed: int | str | Column) -> Column:
    """Reproducible 32-bit hash of ``seed:value``.

    The first eight hex digits of the MD5 of the text ``f"{seed}:{value}"``,
    read as an unsigned integer.  Unlike ``rand(seed)`` it depends only on the
    value, never on partitioning, so splits and samples are identical on any
    cluster layout and can be reproduced in other engines.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat(seed_col.cast("string"), F.lit(":"), col_of(value).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 UTC, independent of the session zone."""
    return F.unix_micros(col_of(ts))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def safe_ratio(num: Column, den: Column, zero_value: float | None = None) -> Column:
    """``num / den`` as a double; ``zero_value`` (default null) when ``den`` is 0."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    if zero_value is None:
        return ratio
    return F.coalesce(ratio, F.lit(float(zero_value)))


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into SQL null so aggregates skip gaps the way missing data should."""
    x = col_of(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def nan_to_null_all(df, columns=None):
    """Apply :func:`nan_to_null` to every floating column of ``df``."""
    names = columns or [f.name for f in df.schema.fields
                        if isinstance(f.dataType, (DoubleType, FloatType))]
    if not names:
        return df
    return df.withColumns({n: nan_to_null(n).cast(df.schema[n].dataType) for n in names})


def parse_decimal_text(c: str | Column) -> Column:
    """Read text as a decimal number after trimming white space.

    ``' 73 '``, ``'73'`` and ``'73.0'`` give 73.0; anything that is not a plain
    decimal number (``'NA'``, ``'n/a'``, empty text, null) gives null.
    """
    text = F.regexp_replace(col_of(c), r"^\s+|\s+$", "")
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def collapse_spaces(c: str | Column) -> Column:
    """Trim and collapse runs of white space to one space."""
    return F.trim(F.regexp_replace(col_of(c), r"\s+", " "))

"""Column expressions shared by the operators (all JVM-side Spark SQL)."""

from anchorwise.functions.expressions import (
    epoch_micros,
    nan_to_null,
    parse_decimal_text,
    safe_ratio,
    stable_hash,
    utc_date,
)

__all__ = ["epoch_micros", "nan_to_null", "parse_decimal_text", "safe_ratio",
           "stable_hash", "utc_date"]

"""Column expressions: casts, time conversion, keys, fingerprints, labels."""

from hackney.functions.scalar import (
    ACCEPTED_PAYMENT_TYPES,
    PAYMENT_LABELS,
    calendar_month,
    calendar_quarter,
    calendar_year,
    double_from_text,
    elapsed_hours,
    elapsed_seconds,
    fill_default,
    growth_rate,
    int_from_text,
    nanos_to_timestamp,
    parse_strict_timestamp,
    parse_timestamp,
    payment_label,
    replace_text,
    row_fingerprint,
    safe_cast,
    surrogate_key,
    timestamp_text_utc,
    timestamp_to_nanos,
    to_day,
    to_nullable_int,
    to_numeric,
)

__all__ = [
    "ACCEPTED_PAYMENT_TYPES",
    "PAYMENT_LABELS",
    "calendar_month",
    "calendar_quarter",
    "calendar_year",
    "double_from_text",
    "elapsed_hours",
    "elapsed_seconds",
    "fill_default",
    "growth_rate",
    "int_from_text",
    "nanos_to_timestamp",
    "parse_strict_timestamp",
    "parse_timestamp",
    "payment_label",
    "replace_text",
    "row_fingerprint",
    "safe_cast",
    "surrogate_key",
    "timestamp_text_utc",
    "timestamp_to_nanos",
    "to_day",
    "to_nullable_int",
    "to_numeric",
]

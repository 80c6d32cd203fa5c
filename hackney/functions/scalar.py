"""Column expressions used by the trip jobs.

Every function here returns a ``Column`` built from Spark's own
expressions, so it runs inside whole-stage code generation and never
ships rows to a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hackney.schemas import NUMERIC_SQL

# Payment type codes and their labels.  Any other code, NULL included,
# is labelled EMPTY.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_LABEL_OTHER = "EMPTY"
ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]

# Text standing in for NULL inside a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

NANOS_PER_SECOND = 1_000_000_000
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def safe_cast(c, to: str) -> Column:
    """Cast that yields NULL instead of failing; fractions are rounded."""
    c = col(c)
    if to in ("bigint", "int", "long", "integer", "smallint", "tinyint"):
        return F.round(c.try_cast("decimal(38,9)")).try_cast(to)
    return c.try_cast(to)


def to_numeric(c) -> Column:
    """Strict cast to ``decimal(38,9)``, rounding to nine places."""
    return col(c).cast(NUMERIC_SQL)


def to_nullable_int(c) -> Column:
    """Strict integer cast of text that keeps blanks as NULL.

    ``'1.0'`` is accepted; a fractional value such as ``'1.5'`` is an
    error rather than being silently truncated.
    """
    c = col(c)
    text = F.nullif(F.trim(c.cast("string")), F.lit(""))
    as_dec = text.cast("decimal(38,9)")
    return (
        F.when(as_dec.isNull(), F.lit(None).cast("bigint"))
        .when(as_dec != F.floor(as_dec),
              F.raise_error(F.concat(F.lit("non-integral id value: "), text)))
        .otherwise(as_dec.cast("bigint"))
    )


def nanos_to_timestamp(c) -> Column:
    """Epoch nanoseconds to a UTC timestamp rounded to whole seconds.

    Halves round away from zero; the arithmetic is exact on longs.
    """
    c = col(c)
    half = F.lit(NANOS_PER_SECOND // 2)
    nanos = F.lit(NANOS_PER_SECOND)
    seconds = F.when(c >= 0, _div(c + half, nanos)).otherwise(_div(c - half, nanos))
    return F.timestamp_seconds(seconds)


def timestamp_to_nanos(c) -> Column:
    """UTC timestamp to epoch nanoseconds."""
    return F.unix_micros(col(c)) * F.lit(1000)


def parse_timestamp(c, fmt: str = TEXT_TIME_FORMAT) -> Column:
    """Text in ``fmt`` to a timestamp in the session zone; NULL if invalid."""
    return F.try_to_timestamp(col(c), F.lit(fmt))


def parse_strict_timestamp(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp; anything else is NULL.

    The text must match the pattern exactly: a ``T`` separator, a
    fraction or surrounding blanks give NULL.
    """
    c = col(c)
    return F.when(c.rlike(_TIME_TEXT), F.try_to_timestamp(c, F.lit(TEXT_TIME_FORMAT)))


def is_int_text(c) -> Column:
    """Optional sign and digits."""
    return col(c).rlike(_INT_TEXT)


def is_decimal_text(c) -> Column:
    """Optional sign, digits and an optional fraction."""
    return col(c).rlike(_DECIMAL_TEXT)


def is_time_text(c) -> Column:
    return col(c).rlike(_TIME_TEXT)


def int_from_text(c) -> Column:
    """Int when the text is a sign and digits within range, else NULL."""
    c = col(c)
    return F.when(is_int_text(c), c.try_cast("int"))


def long_from_text(c) -> Column:
    """Long when the text is a sign and digits within range, else NULL."""
    c = col(c)
    return F.when(is_int_text(c), c.try_cast("bigint"))


def double_from_text(c) -> Column:
    """Double when the text is a plain decimal number, else NULL."""
    c = col(c)
    return F.when(is_decimal_text(c), c.try_cast("double"))


def calendar_year(ts) -> Column:
    return F.year(col(ts)).cast("bigint")


def calendar_quarter(ts) -> Column:
    return F.quarter(col(ts)).cast("bigint")


def calendar_month(ts) -> Column:
    return F.month(col(ts)).cast("bigint")


def to_day(ts) -> Column:
    return F.to_date(col(ts))


def elapsed_seconds(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when reversed."""
    return F.unix_seconds(col(end)) - F.unix_seconds(col(start))


def elapsed_hours(start, end) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("HOUR", col(start), col(end))


def fill_default(c, value) -> Column:
    return F.coalesce(col(c), F.lit(value))


def replace_text(c, old: str, new: str) -> Column:
    return F.replace(col(c), F.lit(old), F.lit(new))


def surrogate_key(*parts) -> Column:
    """Hex MD5 of the parts' text joined by ``-``; NULL parts use a token."""
    texts = [F.coalesce(col(p).cast("string"), F.lit(SURROGATE_NULL)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def row_fingerprint(*parts) -> Column:
    """16-byte MD5 of the parts' text, concatenated with no separator.

    NULL counts as empty text.  Timestamps print as
    ``yyyy-MM-dd HH:mm:ss+00``.
    """
    texts = []
    for p in parts:
        texts.append(F.coalesce(col(p), F.lit("")))
    return F.unhex(F.md5(F.concat(*texts)))


def timestamp_text_utc(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss+00`` text of a UTC timestamp."""
    return F.concat(F.date_format(col(ts), TEXT_TIME_FORMAT), F.lit("+00"))


def payment_label(c) -> Column:
    """Label of a payment type code; unknown codes and NULL are EMPTY."""
    c = col(c)
    expr = None
    for code, label in PAYMENT_LABELS.items():
        expr = (F.when(c == code, F.lit(label)) if expr is None
                else expr.when(c == code, F.lit(label)))
    return expr.otherwise(F.lit(PAYMENT_LABEL_OTHER))


def growth_rate(cur, prev) -> Column:
    """``cur / prev - 1``; NULL when ``prev`` is NULL or zero."""
    return F.try_divide(col(cur), col(prev)) - F.lit(1)

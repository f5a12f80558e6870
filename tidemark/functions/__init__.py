"""Scalar column functions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.  Each takes and returns a
``pyspark.sql.Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that the surrogate-key convention substitutes for a NULL part.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# Text format of a timestamp inside a surrogate key.
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(text: Column | str) -> Column:
    """JSON text to a variant; invalid JSON (or repeated object keys) gives NULL."""
    return F.try_parse_json(_c(text))


def payload_path(variant: Column | str, path: str) -> Column:
    """Text at a JSON path of a variant; a missing path or JSON null gives NULL.

    ``path`` uses dots, e.g. ``"after.account_id"``; it is case-sensitive.
    """
    return F.try_variant_get(_c(variant), "$." + path, "string")


def try_integer(text: Column | str) -> Column:
    """Number or numeric text to a 64-bit integer, rounded half up; NULL when not numeric."""
    return _c(text).try_cast("decimal(38,0)").try_cast("bigint")


def try_money(text: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Number or numeric text (exponent form allowed) to a decimal rounded half up.

    NULL when the text is not numeric or does not fit the decimal.
    """
    return _c(text).try_cast(f"decimal({precision},{scale})")


def try_timestamp(text: Column | str) -> Column:
    """ISO text to a zone-less timestamp; any offset or ``Z`` is dropped, not applied.

    NULL when the text is not a valid timestamp.
    """
    return _c(text).try_cast("timestamp_ntz")


def decode_utf8(raw: Column | str) -> Column:
    """Bytes to text with invalid UTF-8 sequences replaced by U+FFFD; NULL or empty gives NULL."""
    raw = _c(raw)
    text = F.make_valid_utf8(raw.cast("string"))
    return F.when(raw.isNotNull() & (F.length(raw) > 0), text)


def epoch_to_iso_millis(ts: Column | str) -> Column:
    """Broker time to ISO UTC text with milliseconds and ``+00:00``; the epoch start gives NULL.

    Expects a session time zone of UTC.
    """
    ts = _c(ts)
    text = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'000+00:00'")
    return F.when(ts.isNotNull() & (F.unix_micros(ts.cast("timestamp")) != 0), text)


def iso_utc_text(ts: Column | str) -> Column:
    """Timestamp to ISO UTC text with microseconds and ``+00:00``."""
    return F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def time_partitions(ts: Column | str) -> list[Column]:
    """UTC year, month, day and hour of a time, as integer columns."""
    ts = _c(ts)
    return [
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
    ]


def hour_bucket(ts: Column | str) -> Column:
    """Truncate a zone-less timestamp to the start of its clock hour."""
    return F.date_trunc("hour", _c(ts)).cast("timestamp_ntz")


def surrogate_key(*parts: Column | str, timestamp_parts: tuple[int, ...] = ()) -> Column:
    """Lowercase hex MD5 of the parts as text joined by ``-``; a NULL part becomes a placeholder.

    ``timestamp_parts`` lists the positions of parts that are timestamps; they are
    formatted as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` so keys do not depend on a session setting.
    """
    texts = []
    for i, p in enumerate(parts):
        col = _c(p)
        text = F.date_format(col, KEY_TIMESTAMP_FORMAT) if i in timestamp_parts else col.cast("string")
        texts.append(F.coalesce(text, F.lit(NULL_KEY_PART)))
    return F.md5(F.concat_ws("-", *texts))


def zero_fill(c: Column | str) -> Column:
    """A missing measure becomes 0."""
    return F.coalesce(_c(c), F.lit(0))


def topic_table(topic: Column | str) -> Column:
    """Table name of a change topic: the text after its last dot."""
    return F.substring_index(_c(topic), ".", -1)


def to_ts(value) -> Column:
    """A literal zone-less timestamp from ``'yyyy-MM-dd HH:mm:ss'`` text or a ``datetime``."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("timestamp_ntz")

"""Column expressions: epoch conversion, decimal rounding, width guards, calendar parts.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
Times are converted to zone-less timestamps holding the UTC wall clock, which makes
every calendar part independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.schemas import NARROW_DECIMAL, PLAY_PAGE

__all__ = [
    "epoch", "epoch_millis", "valid_millis", "narrow_decimal", "convert", "strict",
    "too_wide", "fit_width", "require", "upper_key", "hour_of", "day_of", "week_of",
    "month_of", "year_of", "weekday_of", "is_play", "region_of",
    "platform_of", "PLATFORMS", "format_ts",
]


def epoch() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def epoch_millis(c: Column) -> Column:
    """Epoch milliseconds (number or numeric text, with an optional fraction) as a
    zone-less UTC wall-clock timestamp."""
    return F.timestamp_add("MILLISECOND", c, epoch())



def valid_millis(ms: Column) -> Column:
    """Epoch milliseconds of the years 1 to 9999; NULL beyond them."""
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), ms)


def format_ts(ts: Column) -> Column:
    """Text form of a timestamp used in audit reports."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")



def narrow_decimal(c: Column) -> Column:
    """Narrow a staging decimal to a whole number, half away from zero."""
    return c.cast(NARROW_DECIMAL)


def _blank_to_null(c: Column, source: T.DataType) -> Column:
    return F.nullif(c, F.lit("")) if isinstance(source, T.StringType) else c


def convert(c: Column, source: T.DataType, target: T.DataType) -> tuple[Column, Column]:
    """Convert ``c`` from ``source`` to ``target`` type.

    Returns ``(value, bad)`` where ``bad`` is true when a non-NULL input did not convert.
    Text input that is empty becomes NULL for non-text targets.  Timestamps are read as
    epoch milliseconds; integers accept integral decimals such as ``"12.0"``.
    """
    if isinstance(target, T.StringType):
        value = c if isinstance(source, T.StringType) else c.cast(T.StringType())
        return value, F.lit(False)
    raw = _blank_to_null(c, source)
    if isinstance(target, T.TimestampNTZType):
        if isinstance(source, (T.LongType, T.IntegerType)):
            ms = valid_millis(raw.cast(T.LongType()))
        else:
            ms = valid_millis(raw.try_cast(T.DecimalType(38, 6)).try_cast(T.LongType()))
        value = F.when(ms.isNotNull(), epoch_millis(ms))
        bad = raw.isNotNull() & ms.isNull()
        return value, bad
    if isinstance(target, (T.IntegerType, T.LongType)):
        if isinstance(source, T.StringType):
            # Plain integer text converts directly; integral decimals such as "12.0"
            # take the slower decimal route only when the direct cast fails.
            as_dec = raw.try_cast(T.DecimalType(38, 6))
            integral = as_dec == F.floor(as_dec)
            value = F.coalesce(raw.try_cast(target), F.when(integral, as_dec.try_cast(target)))
        else:
            value = raw.try_cast(target)
        return value, raw.isNotNull() & value.isNull()
    value = raw.try_cast(target)
    return value, raw.isNotNull() & value.isNull()


def strict(value: Column, bad: Column, what: str) -> Column:
    """Fail the job when ``bad`` holds; otherwise pass ``value`` through."""
    return F.when(bad, F.raise_error(F.lit(f"value does not convert: {what}"))).otherwise(value)


def too_wide(c: Column, limit: int) -> Column:
    return F.octet_length(c) > F.lit(limit)


def fit_width(c: Column, limit: int, what: str) -> Column:
    """Pass ``c`` through, failing the job when it is wider than ``limit`` UTF-8 bytes."""
    return F.when(
        too_wide(c, limit),
        F.raise_error(F.concat(F.lit(f"value wider than {limit} bytes in {what}: "), F.substring(c, 1, 40))),
    ).otherwise(c)


def require(c: Column, what: str) -> Column:
    """Pass ``c`` through, failing the job on NULL."""
    return F.coalesce(c, F.raise_error(F.lit(f"NULL in required column {what}")))


def upper_key(c: Column) -> Column:
    """Join key for titles: upper case only, no trimming or accent folding."""
    return F.upper(c)


def hour_of(ts: Column) -> Column:
    return F.hour(ts)


def day_of(ts: Column) -> Column:
    return F.dayofmonth(ts)


def week_of(ts: Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(ts)


def month_of(ts: Column) -> Column:
    return F.month(ts)


def year_of(ts: Column) -> Column:
    """Calendar year (not the ISO week-numbering year)."""
    return F.year(ts)


def weekday_of(ts: Column) -> Column:
    """Day of week, 0 for Sunday to 6 for Saturday."""
    return F.dayofweek(ts) - 1



def is_play(page: Column) -> Column:
    return page == F.lit(PLAY_PAGE)



def region_of(location: Column) -> Column:
    """Text after the last ', ' of a location, without white space around it; the whole text without one."""
    last = F.substring_index(location, ", ", -1)
    return F.regexp_replace(last, r"^\s+|\s+$", "")


# Device platforms read from the user agent: substring searched (case-sensitive, in this
# order) and the platform name reported for it.
PLATFORMS = [
    ("iPhone", "iPhone"),
    ("iPad", "iPad"),
    ("Android", "Android"),
    ("Windows", "Windows"),
    ("Macintosh", "Mac"),
    ("Linux", "Linux"),
]


def platform_of(user_agent: Column) -> Column:
    expr = F.when(user_agent.isNull(), F.lit("unknown"))
    for needle, name in PLATFORMS:
        expr = expr.when(user_agent.contains(needle), F.lit(name))
    return expr.otherwise(F.lit("other"))

"""Column expressions: every one is a built-in Spark expression, so it runs inside
whole-stage code generation and never calls Python per row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

MILLIS_PER_DAY = 86_400_000

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.  Nothing else, not even inner spaces or a final line break.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_length(text: ColumnOrName) -> Column:
    """Length of a string in UTF-16 code units, as the JVM counts it.

    A character above U+FFFF is a surrogate pair and counts 2, which Spark's
    ``length`` (code points) does not do.  Null stays null.
    """
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("long")


def square(value: ColumnOrName) -> Column:
    """``value * value`` in 64-bit arithmetic, so 46341 squared does not overflow."""
    v = _col(value).cast("long")
    return v * v


def divisible_by(value: ColumnOrName, n: int = 2) -> Column:
    """True when ``value`` is divisible by ``n``; null for a null value."""
    return _col(value) % F.lit(n) == 0


def contains_all(text: ColumnOrName, terms: Sequence[str]) -> Column:
    """True when ``text`` holds every term as a case-sensitive substring."""
    t = _col(text)
    return reduce(lambda a, b: a & b, [t.contains(term) for term in terms])


def optional_field(value: ColumnOrName, field: str | None = None, default=None) -> Column:
    """A field of an optional struct (or an optional value), with a fallback.

    The fallback applies when the struct is null, the field is null, or (with no
    ``field``) the value itself is null.
    """
    v = _col(value)
    got = v.getField(field) if field is not None else v
    return got if default is None else F.coalesce(got, F.lit(default))


def epoch_millis_to_timestamp(ms: ColumnOrName) -> Column:
    """Epoch milliseconds to a UTC instant; the session time zone plays no part."""
    return F.timestamp_millis(_col(ms))


def split_on_spaces(text: ColumnOrName) -> Column:
    """Split on U+0020 only, keeping empty words the way ``String.split(" ")`` does.

    An empty string gives one empty word, a string of only spaces gives none, and
    otherwise trailing empty words are dropped while leading and inner ones stay.
    Tabs and carriage returns are ordinary characters.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast(T.ArrayType(T.StringType())))
        .otherwise(F.split(trimmed, " "))
    )


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """A double when the trimmed text is a plain decimal (``6.0``, ``-1``, ``1e2``).

    Anything else gives null: empty text, ``NaN``, ``1,2``, ``<0.5``, ``12.0 g/dL``.
    Only spaces are trimmed.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def limits_predicate(category: ColumnOrName, value: ColumnOrName, limits: Mapping[str, float]) -> Column:
    """True when ``category`` equals a limit's name exactly and ``value`` is below it.

    Null name or value gives null, which filters and ``count_if`` treat as false;
    the bare OR of comparisons is what the Parquet reader can push down.
    """
    c, v = _col(category), _col(value)
    parts = [(c == F.lit(name)) & (v < F.lit(limit)) for name, limit in limits.items()]
    return reduce(lambda a, b: a | b, parts)


def to_epoch_millis(instant: str | dt.datetime | dt.date | int) -> int:
    """An instant as epoch milliseconds; naive values and ISO strings without an
    offset are taken as UTC."""
    if isinstance(instant, int):
        return instant
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if isinstance(instant, dt.date) and not isinstance(instant, dt.datetime):
        instant = dt.datetime(instant.year, instant.month, instant.day)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * MILLIS_PER_DAY) + (delta.seconds * 1000) + (delta.microseconds // 1000)


def lookback_cutoff_millis(as_of=None, days: int = 730) -> Column:
    """The earliest epoch millisecond inside a lookback of exactly ``days`` days.

    ``as_of`` defaults to the query's start time, which Spark folds into a literal,
    so the comparison still reaches the Parquet scan as a pushed filter.
    """
    if as_of is None:
        return F.unix_millis(F.current_timestamp()) - F.lit(days * MILLIS_PER_DAY)
    return F.lit(to_epoch_millis(as_of) - days * MILLIS_PER_DAY)


def within_lookback(time_ms: ColumnOrName, as_of=None, days: int = 730) -> Column:
    """True when an epoch-millisecond time is at or after ``as_of`` minus ``days``.

    There is no upper bound, so future times are kept; null is never kept.
    """
    return _col(time_ms) >= lookback_cutoff_millis(as_of, days)


def in_date_range(time_ms: ColumnOrName, start=None, end=None) -> Column:
    """Half-open ``[start, end)`` test on an epoch-millisecond column.

    Either bound may be ``None`` for no bound.  With a bound a null time gives
    null, which a filter drops; with neither, every row passes, nulls included.
    """
    t = _col(time_ms)
    cond = None
    if start is not None:
        cond = t >= F.lit(to_epoch_millis(start))
    if end is not None:
        upper = t < F.lit(to_epoch_millis(end))
        cond = upper if cond is None else cond & upper
    return F.lit(True) if cond is None else cond


def order_key(order: ColumnOrName, tiebreak: ColumnOrName) -> Column:
    """One sortable decimal for "greatest ``order`` first, then smallest ``tiebreak``".

    ``order`` is a timestamp (taken as microseconds), ``tiebreak`` a 64-bit integer.
    The key is ``order * 2^64 + (2^63 - 1 - tiebreak)``: the second term lies in
    ``[0, 2^64)`` for every 64-bit tiebreak, so it never spills into the order
    part, and the whole key fits in DECIMAL(38, 0) for any timestamp Spark can
    hold.  Because the type is a fixed-size aggregation buffer, ``max``/``max_by``
    over it stay in hash aggregation with a map-side partial step, instead of the
    sort aggregation a struct key would force.
    """
    o = _col(order)
    return order_key_from_long(F.unix_micros(o.cast("timestamp")), tiebreak)


def order_key_from_long(order: ColumnOrName, tiebreak: ColumnOrName) -> Column:
    """``order_key`` for an order that is already a 64-bit integer."""
    scale = F.lit(Decimal(2**64)).cast("decimal(38,0)")
    top = F.lit(Decimal(2**63 - 1)).cast("decimal(38,0)")
    return _col(order).cast("decimal(38,0)") * scale + (top - _col(tiebreak).cast("decimal(38,0)"))

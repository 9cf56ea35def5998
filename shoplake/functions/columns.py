"""Built-in column expressions used by every job.

All of them compile to JVM expressions inside whole-stage code generation;
none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout of a landed event time: zone-less, zero padded.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# Shape check for EVENT_TIME_FORMAT; the calendar check comes on top of it.
_EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Text the catalog feed writes instead of a price it could not determine.
PRICE_SENTINEL = "invalid_price"
# A plain signed decimal number: optional sign, digits, optional point.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Expected formats of landed ids: 'C' or 'P' and nine ASCII digits, and a
# lower-case UUID text for transaction ids.
ID_FORMATS = {
    "customer_id": r"^C[0-9]{9}\z",
    "product_id": r"^P[0-9]{9}\z",
    "transaction_id": r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time_or_null(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd'T'HH:mm:ss`` to TIMESTAMP_NTZ; NULL when invalid.

    Valid means the exact zero-padded layout and a real calendar date and
    time. Building the value from its parts avoids both the session time zone
    and ANSI parse errors, so callers can flag bad rows instead of failing.
    """
    t = _col(text)

    def part(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).cast("int")

    seconds = part(18, 2)
    built = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds)
    return F.when(t.rlike(_EVENT_TIME_SHAPE) & (seconds < 60), built)


def bad_event_time(text: Column | str) -> Column:
    """True for a non-NULL event time text that does not parse."""
    t = _col(text)
    return t.isNotNull() & event_time_or_null(t).isNull()


def parse_event_time_strict(text: Column | str) -> Column:
    """Parse an event time, raising under ANSI mode when it is invalid."""
    return F.to_timestamp_ntz(_col(text), F.lit(EVENT_TIME_FORMAT))


def bad_price_text(text: Column | str) -> Column:
    """True for a price text that is neither NULL, the sentinel nor a plain decimal."""
    t = _col(text)
    return t.isNotNull() & (t != F.lit(PRICE_SENTINEL)) & ~t.rlike(_PLAIN_DECIMAL)


def price_from_text(text: Column | str) -> Column:
    """Catalog price text to DOUBLE: the sentinel becomes 0.0, NULL stays NULL.

    Callers reject rows flagged by :func:`bad_price_text` first, so the cast
    only sees plain decimals.
    """
    t = _col(text)
    return F.when(t == F.lit(PRICE_SENTINEL), F.lit(0.0)).otherwise(t.try_cast("double"))


def too_long(text: Column | str, limit: int) -> Column:
    """True when a text has more than ``limit`` Unicode characters."""
    return F.char_length(_col(text)) > F.lit(limit)


def amount(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Line amount: units times unit price, NULL when either is NULL."""
    return _col(quantity).cast("double") * _col(price)


def zero_if_null(c: Column | str) -> Column:
    """Turn a NULL sum into 0.0."""
    return F.coalesce(_col(c), F.lit(0.0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that gives NULL instead of failing on a zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator))


def reconcile_price(observed: Column | str, listed: Column | str) -> Column:
    """The observed (highest positive) sale price when there is one, else the listed price."""
    return F.coalesce(_col(observed), _col(listed))


def batch_date(instant: Column | str) -> Column:
    """Calendar date of a zone-less instant (e.g. a file's arrival time),
    taken as it reads in UTC; never the wall clock of the machine."""
    return F.to_date(_col(instant))


def calendar_month(ts: Column | str) -> Column:
    """First day of the calendar month of a zone-less timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month")


def id_format_ok(column_name: str) -> Column:
    """True when the named id column matches its expected format."""
    return F.col(column_name).rlike(ID_FORMATS[column_name])


def normal_text(column: str) -> Column:
    """A text without surrounding white space, in lower case: how spellings are compared."""
    return F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))

"""Column expressions over the feed's text stamps and integer dates.

Stamps are ``yyyyMMddHHmmss`` text in UTC; event dates are ``yyyyMMdd``
integers.  Anything that is not a valid time reads as null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _digits(col: Column, start: int, length: int) -> Column:
    return F.substring(col, start, length).try_cast("int")


def stamp_parts(stamp: Column | str, digits: int = 14) -> dict[str, Column]:
    """Year, month, day, hour, minute (and second) of a digit stamp, all null
    unless the stamp is exactly ``digits`` decimal digits naming a real instant."""
    col = _c(stamp)
    parts = {"year": _digits(col, 1, 4), "month": _digits(col, 5, 2), "day": _digits(col, 7, 2),
             "hour": _digits(col, 9, 2), "minute": _digits(col, 11, 2)}
    second = _digits(col, 13, 2) if digits == 14 else F.lit(0)
    instant = F.try_make_timestamp(parts["year"], parts["month"], parts["day"], parts["hour"],
                                   parts["minute"], second, F.lit("UTC"))
    valid = col.rlike(f"^[0-9]{{{digits}}}$") & (second < 60) & instant.isNotNull()
    out = {name: F.when(valid, value) for name, value in parts.items()}
    out["second"] = F.when(valid, second)
    out["instant"] = F.when(valid, instant)
    return out


def stamp_to_timestamp(stamp: Column | str, digits: int = 14) -> Column:
    """A ``yyyyMMddHHmmss`` (or, with ``digits=12``, ``yyyyMMddHHmm``) UTC stamp as a timestamp.

    Parsed field by field in UTC, so the instant does not depend on the
    session's time zone.
    """
    return stamp_parts(stamp, digits)["instant"]


def batch_parts(batch_id: Column | str) -> dict[str, Column]:
    """Parts of a batch's first 12 characters read as ``yyyyMMddHHmm``; seconds are ignored."""
    return stamp_parts(F.substring(_c(batch_id), 1, 12), digits=12)


def batch_time(batch_id: Column | str) -> Column:
    """Instant of a batch: its first 12 characters as ``yyyyMMddHHmm`` in UTC."""
    return batch_parts(batch_id)["instant"]


def int_date(value: Column | str) -> Column:
    """A ``yyyyMMdd`` integer as a date; null when it is not a valid day."""
    text = _c(value).cast("string")
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def event_id(text: Column | str) -> Column:
    """A text event id as a 64-bit integer.

    Surrounding white space is removed; anything but an optionally signed run
    of decimal digits that fits in 64 bits is null, so it matches no event.
    Spark's own cast does exactly that (it trims white space and rejects
    decimals, exponents and overflow); ids holding other control characters
    are refused first, since the cast would trim those too.
    """
    col = _c(text)
    return F.when(~col.rlike("[\\x00-\\x08\\x0e-\\x1f]"), col.try_cast("bigint"))


def month_label(year_month: Column | str) -> Column:
    """Lower-case English three-letter month of a ``yyyyMM`` text, such as ``'jun'``."""
    month = F.substring(_c(year_month), 5, 2).try_cast("int")
    names = F.array(*[F.lit(m) for m in (
        "jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")])
    return F.when(month.between(1, 12), F.element_at(names, month))

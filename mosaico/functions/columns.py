"""Column expressions used by the pipelines.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Timestamps are ``timestamp_ntz`` wall-clock values; rendering
goes through ``cast(... as string)`` rather than ``date_format`` so that no
session time zone can shift them.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_US_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_codes(c: Column | str, labels: Mapping) -> Column:
    """Label of a code; unknown codes and NULL give NULL."""
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(labels.items())])
    return F.try_element_at(table, _col(c))


def decode_with_default(c: Column | str, labels: Mapping, default: str) -> Column:
    """Label of a code; unknown codes and NULL give ``default``."""
    return F.coalesce(decode_codes(c, labels), F.lit(default))


def timestamp_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` on a 24-hour clock, never shifted by a zone."""
    return F.substring(_col(c).cast("string"), 1, 19)


def legacy_timestamp_text(c: Column | str) -> Column:
    """The old warehouse rendering: a 12-hour clock hour and the *month* where
    the minutes belong (``2021-03-05 14:47:09`` gives ``2021-03-05 02:03:09``)."""
    s = _col(c).cast("string")
    hour12 = (F.substring(s, 12, 2).cast("int") + 11) % 12 + 1
    return F.concat(F.substring(s, 1, 10), F.lit(" "), F.lpad(hour12.cast("string"), 2, "0"),
                    F.lit(":"), F.substring(s, 6, 2), F.lit(":"), F.substring(s, 18, 2))


def month_text(c: Column | str, pattern: str = "yyyy-MM") -> Column:
    """Year and month of a date as text, for example ``2021-03`` or ``2021/03``."""
    return F.date_format(_col(c), pattern)


def concat_strict(*cols: Column | str, sep: str = "-") -> Column:
    """Join the parts with ``sep``; NULL when any part is NULL."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def second_piece(c: Column | str, delim: str = "- ") -> Column:
    """Text between the first and second ``delim``, untrimmed; '' when absent."""
    return F.split_part(_col(c), F.lit(delim), F.lit(2))


def combine_date_time(day: Column | str, seconds: Column | str) -> Column:
    """A date plus seconds after midnight as ``timestamp_ntz``; NULL if either is NULL."""
    return F.timestamp_add("SECOND", _col(seconds), _col(day).cast("timestamp_ntz"))


def parse_time_text(c: Column | str) -> Column:
    """Parse text written exactly as ``yyyy-MM-dd HH:mm:ss``; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(TIME_TEXT), c.try_cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a fraction; NULL when either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(float(_US_PER_SECOND))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / F.lit(60.0)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / F.lit(3600.0)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def signed_amount(amount: Column | str, is_expense: Column | str) -> Column:
    """Expenses are negative; a false or NULL flag keeps the sign."""
    return F.when(_col(is_expense), -_col(amount)).otherwise(_col(amount))


def cpf_digits(c: Column | str) -> Column:
    """A tax id with '.', '-' and spaces removed when that leaves exactly 11
    digits; NULL otherwise."""
    digits = F.regexp_replace(_col(c), r"[.\- ]", "")
    return F.when(digits.rlike(r"^[0-9]{11}\z"), digits)


def first_by(*order: Column) -> Column:
    """Sort key for "first by these columns, ascending, NULLs last": compare the
    ``min`` of this struct, then read the payload fields back out of it."""
    fields = []
    for i, c in enumerate(order):
        fields.append(c.isNull().alias(f"_n{i}"))
        fields.append(c.alias(f"_v{i}"))
    return F.struct(*fields)

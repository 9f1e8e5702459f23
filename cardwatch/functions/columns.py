"""Column expressions: parsing feed text, file-name dates, names and predicates.

Everything here is a composition of built-in functions, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.schemas import NAME_DATE_FORMAT

# A transaction time as the feed writes it: yyyy-MM-dd HH:mm:ss, nothing else.
TRANS_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# An amount after ',' is read as '.': optional minus, digits, at most two decimals.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trans_ts_of(text: str | Column) -> Column:
    """Parse a feed transaction time to ``timestamp_ntz``; NULL unless it is a real time.

    The text is trimmed of spaces and must match ``yyyy-MM-dd HH:mm:ss`` exactly; the
    cast to ``timestamp_ntz`` involves no session time zone, and ``try_cast`` turns
    impossible values such as February 30 or hour 24 into NULL.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(TRANS_DATE_PATTERN), t.try_cast("timestamp_ntz"))


def amount_of(text: str | Column) -> Column:
    """Parse a feed amount to ``decimal(10,2)``: ',' or '.' as the decimal mark.

    NULL for anything but an optional minus, digits and at most two decimals, and for
    values that do not fit ``decimal(10,2)``.  Grouping marks (``1 200,00``,
    ``12.345,67``) are rejected rather than guessed.
    """
    t = F.replace(F.trim(_col(text)), F.lit(","), F.lit("."))
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast("decimal(10,2)"))


def is_valid_trans_date(text: str | Column) -> Column:
    return trans_ts_of(text).isNotNull()


def is_valid_amount(text: str | Column) -> Column:
    return amount_of(text).isNotNull()


def file_name_of(path: str | Column) -> Column:
    """Base name of a path: the text after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def name_date_of(name: str | Column, fmt: str = NAME_DATE_FORMAT) -> Column:
    """Business date carried by a file name; NULL when missing or not a real date.

    The token is the text between the name's last '_' and the next '.', read with ``fmt``
    (``ddMMyyyy`` by default).
    """
    # One search does for both the check and the date, as this runs for every line of a feed.
    token = F.regexp_extract(_col(name), rf"_([0-9]{{{len(fmt)}}})\.[^_]*$", 1)
    return F.try_to_date(token, fmt)


def batch_date_of(path: str | Column, fmt: str = NAME_DATE_FORMAT) -> Column:
    """Business date of a feed file from its path (base name only)."""
    return name_date_of(file_name_of(path), fmt)


def full_name(last: str | Column, first: str | Column, middle: str | Column) -> Column:
    """Last, first and middle name joined by single spaces; NULL if any part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL: a report line must not print a
    partial name as if it were whole.
    """
    return F.concat(_col(last), F.lit(" "), _col(first), F.lit(" "), _col(middle))


def expired(valid_to: str | Column, as_of: dt.date) -> Column:
    """``as_of > valid_to``: the last valid day is still valid and NULL never expires."""
    return F.lit(as_of) > _col(valid_to)


def differs(old: str, new: str, attrs: Iterable[str], null_safe: bool = False) -> Column:
    """OR of per-attribute inequality between two rows' columns.

    ``old`` and ``new`` are name patterns with ``{}`` for the attribute, such as
    ``"c.{}"`` for an aliased frame or ``"o_{}"`` for prefixed columns.  With
    ``null_safe=False`` a comparison involving NULL is never a difference (SQL ``<>``);
    with ``null_safe=True`` NULL against a value differs and NULL against NULL does not.
    """
    out = None
    for a in attrs:
        o, n = F.col(old.format(a)), F.col(new.format(a))
        term = ~o.eqNullSafe(n) if null_safe else F.coalesce(o != n, F.lit(False))
        out = term if out is None else out | term
    return out

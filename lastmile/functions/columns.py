"""Column expressions shared by every job: status matching, durations and exact rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastmile.schema import STATUSES, TERMINAL_STATUSES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_status(c="Status") -> Column:
    """The canonical spelling of a status equal to one of the 14 names ignoring letter case.

    Any other value (unknown names, values with surrounding spaces) and NULL are returned as given.
    """
    return F.coalesce(known_status(c), _col(c))


def known_status(c="Status") -> Column:
    """The canonical status name, or NULL when the value matches none of the 14 names."""
    # A lookup names the value once, so that cleaned values are not cleaned again for every status.
    names = F.create_map(*[F.lit(x) for s in STATUSES for x in (s.lower(), s)])
    return names[F.lower(_col(c))]


def is_status(status: str, c="Status") -> Column:
    """True where a canonicalised status (see ``conform_events``) is ``status``; NULL for NULL.

    Frames read through ``conform_events`` carry the canonical spelling of every status that
    equals one of the 14 names ignoring case, so exact equality here matches ignoring case.
    """
    return _col(c) == F.lit(status)


def is_terminal(c="Status") -> Column:
    return _col(c).isin(list(TERMINAL_STATUSES))


def at_status(status: str, value="Timestamp", c="Status") -> Column:
    """``value`` on rows of one status, else NULL (a CASE with no ELSE)."""
    return F.when(is_status(status, c), _col(value))


def count_status(status: str, c="Status") -> Column:
    """Number of rows of one status, 0 when there is none."""
    return F.count_if(F.coalesce(is_status(status, c), F.lit(False)))


def any_status(status: str, c="Status") -> Column:
    """Whether some row of the group has that status."""
    return F.coalesce(F.max(is_status(status, c)), F.lit(False))


def is_assigned(c="PartnerID") -> Column:
    """A partner is assigned when the ID is neither NULL nor the empty string."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def minutes_between(start, end) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero, negative when reversed.

    The session time zone must be UTC for wall-clock timestamps without a zone.
    """
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def month_of(c="Timestamp") -> Column:
    return F.month(_col(c)).cast("int")


def year_of(c="Timestamp") -> Column:
    return F.year(_col(c)).cast("int")


def _div(x: Column, y: Column) -> Column:
    """Integer quotient truncated toward zero; exact for decimal(38,0) operands."""
    return F.call_function("div", x, y)


def rounded_mean(total, count, precision: int = 10) -> Column:
    """Mean ``total / count`` rounded half away from zero to 4 decimals, then to 2.

    This is the rounding of a decimal AVG stored into a DECIMAL(p,2) column. The sum is carried
    as decimal(38,0), so no double arithmetic is involved. NULL when ``count`` is 0 or NULL.
    """
    total = _col(total).cast("decimal(38,0)")
    count = _col(count).cast("decimal(38,0)")
    mag = F.abs(total)
    q4 = _div(mag * F.lit(20000) + count, count * F.lit(2))
    q2 = _div(q4.cast("decimal(38,0)") + F.lit(50), F.lit(100))
    signed = F.when(total < 0, -q2).otherwise(q2)
    value = signed.cast("decimal(38,0)") / F.lit(100)
    return F.when(count > 0, value.cast(f"decimal({precision},2)"))


def percent(part, total, precision: int = 5) -> Column:
    """``100 * part / total`` in exact arithmetic, rounded half away from zero to 2 decimals.

    NULL when ``total`` is 0 or NULL (the NULLIF guard of the rate columns).
    """
    part = _col(part).cast("decimal(38,0)")
    total = _col(total).cast("decimal(38,0)")
    mag = F.abs(part)
    q = _div(mag * F.lit(20000) + total, total * F.lit(2))
    signed = F.when(part < 0, -q).otherwise(q)
    value = signed.cast("decimal(38,0)") / F.lit(100)
    return F.when(total != 0, value.cast(f"decimal({precision},2)"))


def rounded_decimal(c, scale: int = 2, precision: int = 12) -> Column:
    """A decimal rounded half away from zero to ``scale`` decimals."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


def exact_mean(c, precision: int = 12) -> Column:
    """Aggregate: mean of an integer column, rounded half away from zero to 2 decimals."""
    c = _col(c)
    return rounded_2(F.sum(c), F.count(c), precision)


def rounded_2(total, count, precision: int = 12) -> Column:
    """``total / count`` rounded once, half away from zero, to 2 decimals."""
    total = _col(total).cast("decimal(38,0)")
    count = _col(count).cast("decimal(38,0)")
    mag = F.abs(total)
    q = _div(mag * F.lit(200) + count, count * F.lit(2))
    signed = F.when(total < 0, -q).otherwise(q)
    value = signed.cast("decimal(38,0)") / F.lit(100)
    return F.when(count > 0, value.cast(f"decimal({precision},2)"))


def null_safe_key_equal(left, right, columns) -> Column:
    """Join condition comparing key columns with NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])

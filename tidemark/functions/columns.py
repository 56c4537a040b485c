"""Column expressions shared by the GMV jobs and reports; all built-in, all JVM-side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import DEFAULT_SUBSIDIARY


def surrogate_key(reference_date: Column | str, subsidiary: Column | str, snapshot_date: Column | str) -> Column:
    """``<reference_date>_<subsidiary>_<snapshot_date>``; a null part is left out with its separator.

    The key is never parsed back: the default subsidiary itself contains the separator.
    """
    return F.concat_ws(
        "_",
        F.date_format(_col(reference_date), "yyyy-MM-dd"),
        _col(subsidiary),
        F.date_format(_col(snapshot_date), "yyyy-MM-dd"),
    )


def month_label(date_col: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM``; null for a null date."""
    return F.date_format(_col(date_col), "yyyy-MM")


def subsidiary_or_default(subsidiary: Column | str) -> Column:
    """The subsidiary text as stored, or the default when it is missing."""
    return F.coalesce(_col(subsidiary), F.lit(DEFAULT_SUBSIDIARY))


def all_equal_null_safe(left: list[Column], right: list[Column]) -> Column:
    """True when every pair is equal, two nulls counting as equal."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def run_timestamp(snapshot_date: dt.date) -> dt.datetime:
    """Scheduled run time of a snapshot: 06:00 on the day after it."""
    return dt.datetime.combine(snapshot_date + dt.timedelta(days=1), dt.time(6, 0))


def run_timestamp_col(snapshot_date: Column | str) -> Column:
    """Column form of :func:`run_timestamp`."""
    day_after = F.date_add(_col(snapshot_date), 1)
    return F.make_timestamp_ntz(
        F.year(day_after), F.month(day_after), F.dayofmonth(day_after), F.lit(6), F.lit(0), F.lit(0)
    )


def date_lit(value: dt.date | str | None) -> Column:
    """A date literal (typed null for None)."""
    return F.lit(None).cast("date") if value is None else F.lit(str(value)).cast("date")


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal without zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def zorder_value(ranks: list[Column], bits: int) -> Column:
    """The Z-order value that interleaves the low ``bits`` bits of each non-negative rank.

    Bits go from the highest plane down, the first column ahead within each plane. The value is a
    struct of as many longs as all bits need, 63 to each, which compares like the whole number.
    """
    planes = [(rank, b) for b in reversed(range(bits)) for rank in ranks]
    words = []
    for start in range(0, len(planes), 63):
        word = F.lit(0).cast("long")
        for rank, b in planes[start : start + 63]:
            word = F.shiftleft(word, 1).bitwiseOR(F.shiftright(rank.cast("long"), b).bitwiseAND(F.lit(1).cast("long")))
        words.append(word.alias(f"z{start // 63}"))
    return F.struct(*words)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _whole(micros: Column, unit: int) -> Column:
    """Whole units in a microsecond count, rounded down, exact for every timestamp."""
    return F.round((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("bigint")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp (NULL stays NULL)."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(_whole(micros, _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC clock hour."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def day_end(ts: Column | str) -> Column:
    """The next UTC midnight after a timestamp: the end of its calendar day."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_DAY)) + F.lit(_MICROS_PER_DAY))


def iso_date(day: Column | str) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(F.col(day) if isinstance(day, str) else day, "yyyy-MM-dd")


def file_date(path: Column | str) -> Column:
    """The yyyy-MM-dd date written in a daily file's name, or NULL if it holds none."""
    col = F.col(path) if isinstance(path, str) else path
    return F.try_to_date(F.regexp_extract(col, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def utc_text(ts: Column | str, fraction: bool = True) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, plus ``.`` and any
    non-zero fraction without trailing zeros when ``fraction`` is set.

    Built from the microsecond count, so it reads the same whatever the
    session time zone is.
    """
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = _whole(micros, _MICROS_PER_DAY)
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    seconds = F.floor(of_day / F.lit(1_000_000))
    sub = of_day - seconds * F.lit(1_000_000)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    text = F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit(" "),
        two(F.floor(seconds / 3600)),
        F.lit(":"),
        two(F.floor((seconds % 3600) / 60)),
        F.lit(":"),
        two(seconds % 60),
    )
    if not fraction:
        return text
    digits = F.regexp_replace(F.lpad(sub.cast("string"), 6, "0"), "0+$", "")
    return F.when(micros.isNull(), F.lit(None)).otherwise(
        F.concat(text, F.when(sub > 0, F.concat(F.lit("."), digits)).otherwise(F.lit("")))
    )

"""Column expressions used across jobs.

Calendar parts are taken in UTC whatever the session time zone is, rounding of
means is exact integer arithmetic, and random draws are md5 hashes of a seed and
a key so that they do not depend on partitioning or on the engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall(ts) -> Column:
    """A TIMESTAMP instant as a zone-less UTC wall-clock timestamp."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def utc_hour(ts) -> Column:
    """Two-digit UTC hour of day, ``"00"`` to ``"23"``."""
    return F.date_format(utc_wall(ts), "HH")


def utc_day(ts) -> Column:
    """Two-digit UTC day of month, ``"01"`` to ``"31"``."""
    return F.date_format(utc_wall(ts), "dd")


def utc_date(ts) -> Column:
    """UTC calendar date."""
    return F.to_date(utc_wall(ts))


def weekday_utc(ts) -> Column:
    """0 = Monday ... 6 = Sunday, in UTC."""
    return F.weekday(utc_wall(ts))


def round_ratio(num, den, places: int = 2, scale: int = 1) -> Column:
    """``scale * num / den`` rounded to ``places`` decimals, halves away from zero.

    ``num`` and ``den`` are integer columns (a sum and a count), so the result is
    exact: no binary fraction decides a tie.  Null when ``den`` is 0 or null.
    """
    num, den = _col(num).cast("bigint"), _col(den).cast("bigint")
    q = (10 ** places) * scale
    mag = F.abs(num) * F.lit(2 * q) + den
    rounded = F.when(den > 0, F.signum(num).cast("bigint") * F.call_function("div", mag, den * 2))
    return (rounded / F.lit(10 ** places)).cast("double")


def md5_draw(text) -> Column:
    """Unsigned integer of the first 8 hex digits of md5(text), divided by 2^32 (in [0, 1))."""
    return F.conv(F.substring(F.md5(_col(text).cast("string")), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def hash_draw(seed, key) -> Column:
    """``md5_draw(seed || ':' || key)``: a portable uniform draw per (seed, key)."""
    return md5_draw(F.concat(F.lit(str(seed)), F.lit(":"), _col(key).cast("string")))

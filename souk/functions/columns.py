"""Built-in column expressions for time text, durations, money and distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: a date-time 'yyyy-MM-dd HH:mm:ss' or a bare date 'yyyy-MM-dd'.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Time text to timestamp_ntz, or NULL when NULL or not a real date-time.

    The text must have exactly the accepted form; the cast then rejects
    impossible dates such as month 0 or February 30. No time zone is involved,
    so the result does not depend on the session.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def is_unparseable_time(c: Column | str) -> Column:
    """True for non-NULL, non-empty text that parse_time turns into NULL."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit("")) & parse_time(c).isNull()


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Number to decimal(precision, scale), rounding half up.

    A value that does not fit becomes NULL instead of failing the job, and the
    constraint checks then report it.
    """
    return _col(c).try_cast(f"decimal({precision},{scale})")


def round_half_up_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Round a decimal half up to `scale` places and type it decimal(precision, scale)."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


def mean_half_up(total: Column, count: Column, digits: int) -> Column:
    """total / count of whole numbers, rounded once, half up, and scaled by 10^-digits.

    `total` counts units of that scale. Integer division keeps the result exact
    where a decimal quotient would already have been rounded. NULL if count is 0.
    """
    total, count = total.cast("decimal(38,0)"), F.nullif(count.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    units = F.call_function("div", F.abs(total) * 2 + count, count * 2)
    return (F.signum(total).cast("int") * units).cast("decimal(20,0)") * F.lit(1).cast("decimal(1,0)") / F.lit(10 ** digits)


def days_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in seconds / 86400, as double; exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(86_400_000_000.0)


def haversine_km(lat1: Column | str, lng1: Column | str, lat2: Column | str,
                 lng2: Column | str) -> Column:
    """Great-circle distance in km between two points given in degrees.

    NULL when any coordinate is NULL. The asin argument is clamped at 1 with a
    CASE so rounding can never produce NaN, while NULL stays NULL.
    """
    la1, lo1 = F.radians(_col(lat1).cast("double")), F.radians(_col(lng1).cast("double"))
    la2, lo2 = F.radians(_col(lat2).cast("double")), F.radians(_col(lng2).cast("double"))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    root = F.sqrt(a)
    clamped = F.when(root > 1, F.lit(1.0)).otherwise(root)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(clamped)

"""Scalar helpers: NaN handling, exact rounding, step floors and time formats."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Averages are summed and divided as decimals so that rounding ties do not
# depend on the order in which partial sums arrive.
DECIMAL = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; a missing cell and a glitched NaN cell mean the same."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def exact_decimal(c) -> Column:
    return _col(c).cast(DECIMAL)


def half_even_2(c) -> Column:
    """Round a decimal half to even at two places, returned as double."""
    return F.bround(_col(c), 2).cast("double")


def floor_step(c, step: float) -> Column:
    """``floor(x / step) * step``: a display bound on a grid of ``step``."""
    return (F.floor(_col(c) / F.lit(step)) * F.lit(step)).cast("double")


def micros(c) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(_col(c))


def utc_format(c, pattern: str) -> Column:
    """Format a timestamp as UTC wall-clock time, whatever the session zone."""
    tz = SparkSession.active().conf.get("spark.sql.session.timeZone", "UTC")
    local = _col(c).cast("timestamp_ntz")
    return F.date_format(F.convert_timezone(F.lit(tz), F.lit("UTC"), local), pattern)

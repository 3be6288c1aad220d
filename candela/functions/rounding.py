"""Display rounding and NaN handling as Column expressions.

Reports round at display time only; stored features keep full precision.

A mean of twenty 2-place prices often lands exactly on a half cent, where the last bits of a
window sum decide the outcome of a plain ``round(x, 2)``. ``r2`` first snaps the value to
micro-units, which absorbs that noise, and then rounds half away from zero. Adding ``0.0`` turns
a negative zero into a positive one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: Column | str) -> Column:
    """Round to 2 places, halves away from zero, via micro-units; NULL stays NULL."""
    x = _col(c)
    return F.round(F.round(x * F.lit(1e6)) / F.lit(1e4)) / F.lit(100.0) + F.lit(0.0)


def r1(c: Column | str) -> Column:
    """Round to 1 place, halves away from zero, via micro-units; NULL stays NULL."""
    x = _col(c)
    return F.round(F.round(x * F.lit(1e6)) / F.lit(1e5)) / F.lit(10.0) + F.lit(0.0)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so it can never win a comparison or raise a signal."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def defined(c: Column | str) -> Column:
    """True when a double is neither NULL nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)

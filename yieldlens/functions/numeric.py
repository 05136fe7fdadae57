"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_tenths_half_even(x: Column) -> Column:
    """Round a double to one decimal the way Python's ``round(x, 1)`` does.

    Python rounds the exact binary value, ties to even: 6.25 gives 6.2, while 0.15 (just
    below 0.15 in binary) gives 0.1 and 0.05 (just above) gives 0.1.  Spark's ``round``
    and ``bround`` work on the decimal rendering and disagree on such inputs.

    ``s = x * 10`` is rounded once; its exact error is recovered with Fast2Sum
    (Dekker 1971) as ``e = 2x - (s - 8x)``, both ``2x`` and ``8x`` being exact.  When
    ``s`` sits on a half and ``e`` is non-zero the true product is not a tie, and the
    sign of ``e`` picks the side; otherwise ``rint`` rounds half to even.  Adding 0.0
    turns -0.0 into 0.0.
    """
    s = x * F.lit(10.0)
    err = x * F.lit(2.0) - (s - x * F.lit(8.0))
    low = F.floor(s).cast("double")
    is_half = (s - low) == F.lit(0.5)
    rounded = (F.when(is_half & (err > 0), low + F.lit(1.0))
               .when(is_half & (err < 0), low)
               .otherwise(F.rint(s)))
    return rounded / F.lit(10.0) + F.lit(0.0)


def delta_pct(this: Column, last: Column) -> Column:
    """Percent change from ``last`` to ``this``, one decimal; NULL unless last > 0."""
    this_d, last_d = this.cast("double"), last.cast("double")
    return F.when(last_d > 0, round_tenths_half_even((this_d - last_d) / last_d * F.lit(100.0)))

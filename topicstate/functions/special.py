"""Special functions as Spark column expressions.

Spark SQL has no log-gamma function.  ``log_gamma`` evaluates it with the
Stirling series after shifting the argument up by ten with the recurrence
``lgamma(x) = lgamma(x + 10) - ln(x (x + 1) ... (x + 9))``; for ``x > 0`` the
absolute error is below 1e-12.  It stays a native expression, so it runs in
generated code instead of a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SHIFT = 10
HALF_LOG_TWO_PI = 0.5 * math.log(2.0 * math.pi)


def log_gamma(x: Column) -> Column:
    """Natural log of the gamma function for positive arguments."""
    z = x + F.lit(float(SHIFT))
    inv = F.lit(1.0) / z
    inv2 = inv * inv
    series = inv * (F.lit(1.0 / 12) - inv2 * (F.lit(1.0 / 360) - inv2 * (F.lit(1.0 / 1260) - inv2 * F.lit(1.0 / 1680))))
    stirling = (z - F.lit(0.5)) * F.log(z) - z + F.lit(HALF_LOG_TWO_PI) + series
    shifted = F.lit(0.0)
    for i in range(SHIFT):
        shifted = shifted + F.log(x + F.lit(float(i)))
    return stirling - shifted

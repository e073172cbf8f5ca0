"""Rounding rules and special functions.

Two rounding rules appear in the reports: SQL models round halves away from
zero (Spark's ``round``), the exploratory analyses round like NumPy, which
scales, rounds halves to even and scales back.

Spark has no ``erf``; the special functions below call the Commons Math
library that ships with Spark through the ``reflect`` expression, so they run
in the JVM without Python.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_up(col, places: int) -> Column:
    """Round halves away from zero (SQL ``ROUND``)."""
    return F.round(_c(col), places)


def round_half_even(col, places: int) -> Column:
    """Round like NumPy: ``rint(x * 10^p) / 10^p``."""
    scale = float(10 ** places)
    return (F.rint(_c(col) * F.lit(scale)) / F.lit(scale)).cast("double")


def _reflect(cls: str, method: str, *args) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[_c(a).cast("double") for a in args]).cast("double")


def erfc(x) -> Column:
    """Complementary error function."""
    return _reflect("org.apache.commons.math3.special.Erf", "erfc", x)


# Coefficients of the rational approximations in algorithm AS 241 (Wichura 1988), highest power
# first, as numerator and denominator: for the middle, the tails and the far tails.
NORMAL_MIDDLE = (
    (2509.0809287301226727, 33430.575583588128105, 67265.770927008700853, 45921.953931549871457,
     13731.693765509461125, 1971.5909503065514427, 133.14166789178437745, 3.387132872796366608),
    (5226.495278852854561, 28729.085735721942674, 39307.89580009271061, 21213.794301586595867,
     5394.1960214247511077, 687.1870074920579083, 42.313330701600911252, 1.0))
NORMAL_TAIL = (
    (7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177, 1.27045825245236838258,
     3.64784832476320460504, 5.7694972214606914055, 4.6303378461565452959, 1.42343711074968357734),
    (1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966, 0.14810397642748007459,
     0.68976733498510000455, 1.6763848301838038494, 2.05319162663775882187, 1.0))
NORMAL_FAR_TAIL = (
    (2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386, 0.026532189526576123093,
     0.29656057182850489123, 1.7848265399172913358, 5.4637849111641143699, 6.6579046435011037772),
    (2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5, 7.868691311456132591e-4,
     0.0148753612908506148525, 0.13692988092273580531, 0.59983220655588793769, 1.0))


def _ratio(coefficients: tuple[tuple[float, ...], ...], x: Column) -> Column:
    top, bottom = (reduce(lambda value, c: value * x + c, rest, F.lit(first)) for first, *rest in coefficients)
    return top / bottom


def norm_ppf(p) -> Column:
    """Standard normal quantile for probabilities between 0 and 1, to full double precision."""
    q = _c(p) - 0.5
    depth = F.sqrt(-F.log(F.least(_c(p), 1 - _c(p))))
    tail = F.when(depth <= 5, _ratio(NORMAL_TAIL, depth - 1.6)).otherwise(_ratio(NORMAL_FAR_TAIL, depth - 5.0))
    return F.when(F.abs(q) <= 0.425, q * _ratio(NORMAL_MIDDLE, 0.180625 - q * q)).otherwise(F.signum(q) * tail)


def gamma_q(a, x) -> Column:
    """Upper regularized incomplete gamma function Q(a, x)."""
    return _reflect("org.apache.commons.math3.special.Gamma", "regularizedGammaQ", a, x)


def chi2_sf(stat, dof) -> Column:
    """Upper tail of the chi-square distribution: Q(dof / 2, stat / 2)."""
    return gamma_q(_c(dof).cast("double") / 2.0, _c(stat) / 2.0)


def normal_pdf(z) -> Column:
    """Standard normal density."""
    return F.exp(-(_c(z) * _c(z)) / 2.0) / F.lit(math.sqrt(2.0 * math.pi))

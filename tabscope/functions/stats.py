"""Statistical formulas as Column expressions.

Tail probabilities come from the regularised incomplete beta and gamma
functions of Apache Commons Math, which ships with Spark; calling them through
``try_reflect`` keeps every p-value inside the query plan, next to the
aggregates that feed it, with no Python on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _d(x) -> Column:
    return x.cast("double") if isinstance(x, Column) else F.lit(float(x))


def _finite(c: Column) -> Column:
    """Null for NaN and infinities, else the value."""
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b); null when any input is null or out of range."""
    v = F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), _d(x), _d(a), _d(b)).cast("double")
    return _finite(v)


def regularized_gamma_q(a, x) -> Column:
    """Q(a, x), the regularised upper incomplete gamma function."""
    v = F.try_reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), _d(a), _d(x)).cast("double")
    return _finite(v)


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    x = F.try_divide(dof, dof + t * t)
    return F.when(dof > 0, regularized_beta(x, dof / 2.0, 0.5))


def pearson_p(r: Column, n: Column) -> Column:
    """Two-sided p of a Pearson r on n pairs: I(1 - r^2; (n-2)/2, 1/2)."""
    nu = n.cast("double") - 2.0
    x = F.greatest(F.lit(0.0), 1.0 - r * r)
    return F.when((nu > 0) & r.isNotNull(), regularized_beta(x, nu / 2.0, 0.5))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail of the F distribution with (d1, d2) degrees of freedom."""
    d1 = d1.cast("double")
    d2 = d2.cast("double")
    x = F.try_divide(d2, d2 + d1 * f)
    return F.when((d1 > 0) & (d2 > 0) & f.isNotNull(), regularized_beta(x, d2 / 2.0, d1 / 2.0))


def chi2_upper_p(chi2: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution."""
    dof = dof.cast("double")
    return F.when((dof > 0) & chi2.isNotNull(), regularized_gamma_q(dof / 2.0, chi2 / 2.0))


def stars(p: Column) -> Column:
    """Significance stars: *** below 0.001, ** below 0.01, * below 0.05, else empty."""
    return (
        F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*").otherwise("")
    )


def safe_corr(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson r from centred sums; null for a constant side, clipped to [-1, 1]."""
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    clipped = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))
    return F.when((sxx > 0) & (syy > 0) & r.isNotNull(), clipped)


def corrected_skewness(g1: Column, n: Column) -> Column:
    """Bias-corrected G1 from the population skewness g1; needs n >= 3, constant gives 0."""
    nd = n.cast("double")
    g = g1 * F.sqrt(nd * (nd - 1.0)) / (nd - 2.0)
    return F.when(n >= 3, F.coalesce(_finite(g), F.lit(0.0)))


def corrected_kurtosis(g2: Column, n: Column) -> Column:
    """Bias-corrected excess G2 from the population excess kurtosis g2; needs n >= 4."""
    nd = n.cast("double")
    g = ((nd + 1.0) * g2 + 6.0) * (nd - 1.0) / ((nd - 2.0) * (nd - 3.0))
    return F.when(n >= 4, F.coalesce(_finite(g), F.lit(0.0)))


def dagostino_z_skew(g1: Column, n: Column) -> Column:
    """Skewness z-score of D'Agostino, Belanger and D'Agostino (1990)."""
    nd = n.cast("double")
    y = g1 * F.sqrt((nd + 1.0) * (nd + 3.0) / (6.0 * (nd - 2.0)))
    beta2 = (
        3.0 * (nd * nd + 27.0 * nd - 70.0) * (nd + 1.0) * (nd + 3.0)
        / ((nd - 2.0) * (nd + 5.0) * (nd + 7.0) * (nd + 9.0))
    )
    w2 = F.sqrt(2.0 * (beta2 - 1.0)) - 1.0
    return _finite(F.asinh(y * F.sqrt((w2 - 1.0) / 2.0)) / F.sqrt(0.5 * F.log(w2)))


def dagostino_z_kurt(g2: Column, n: Column) -> Column:
    """Kurtosis z-score (Anscombe and Glynn form) from the excess kurtosis g2."""
    nd = n.cast("double")
    b2 = g2 + 3.0
    mean = 3.0 * (nd - 1.0) / (nd + 1.0)
    var = 24.0 * nd * (nd - 2.0) * (nd - 3.0) / ((nd + 1.0) * (nd + 1.0) * (nd + 3.0) * (nd + 5.0))
    x = (b2 - mean) / F.sqrt(var)
    sb1 = (
        6.0 * (nd * nd - 5.0 * nd + 2.0) / ((nd + 7.0) * (nd + 9.0))
        * F.sqrt(6.0 * (nd + 3.0) * (nd + 5.0) / (nd * (nd - 2.0) * (nd - 3.0)))
    )
    a = 6.0 + (8.0 / sb1) * (2.0 / sb1 + F.sqrt(1.0 + 4.0 / (sb1 * sb1)))
    term = (1.0 - 2.0 / a) / (1.0 + x * F.sqrt(2.0 / (a - 4.0)))
    z = (1.0 - 2.0 / (9.0 * a) - F.cbrt(term)) / F.sqrt(2.0 / (9.0 * a))
    return _finite(z)


def half_even(c: Column, places: int) -> Column:
    """Round half to even at ``places`` decimals."""
    return F.bround(c, places)


SQRT_2PI = math.sqrt(2.0 * math.pi)

"""Distribution tails for hypothesis tests, as Column expressions.

Spark has no built-in normal, Student t or chi-square distribution functions,
but it ships Apache Commons Math; ``reflect`` calls its special functions on the
few aggregated rows a test produces. Every expression is guarded so that a NULL
or out-of-domain statistic gives a NULL p-value rather than an error.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL = "org.apache.commons.math3.special."


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(_SPECIAL + cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z: erfc(|z| / sqrt 2)."""
    return F.when(z.isNotNull() & ~F.isnan(z), _call("Erf", "erfc", F.abs(z) / F.lit(2.0 ** 0.5)))


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom (regularized incomplete beta)."""
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t) & ~F.isnan(df)
    x = df / (df + t * t)
    return F.when(ok, _call("Beta", "regularizedBeta", x, df / 2.0, F.lit(0.5)))


def chi_square_upper_p(stat: Column, df: Column) -> Column:
    """P(X >= stat) for a chi-square variable with ``df`` degrees of freedom."""
    ok = stat.isNotNull() & df.isNotNull() & (df > 0) & (stat >= 0)
    return F.when(ok, _call("Gamma", "regularizedGammaQ", df / 2.0, stat / 2.0))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def lift(treatment: Column, control: Column) -> Column:
    """treatment / control - 1, NULL when undefined."""
    return ratio(treatment, control) - F.lit(1.0)

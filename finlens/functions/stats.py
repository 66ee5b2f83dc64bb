"""Distribution functions Spark SQL lacks, as Arrow-batched UDFs.

Used only on aggregated rows (one per tested pair), never per input row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(96)


def _tail_area(angle: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Integral of ``cos(x) ** (df - 1)`` from ``angle`` to pi/2, relative to its value at ``angle``.

    The interval ends where the integrand has fallen below 1e-20 of its start,
    so the nodes stay dense however large ``df`` is.
    """
    power = df - 1
    with np.errstate(divide="ignore"):
        width = np.minimum.reduce([np.pi / 2 - angle, np.sqrt(92 / power), 46 / (power * np.tan(angle))])
    x = angle[:, None] + width[:, None] * (_NODES + 1) / 2
    log_ratio = 0.5 * (np.log1p(-np.sin(x) ** 2) - np.log1p(-np.sin(angle) ** 2)[:, None])
    return width / 2 * (np.exp(power[:, None] * log_ratio) @ _WEIGHTS)


def correlation_p(r, n):
    """Two-sided p-values of correlations ``r`` over ``n`` pairs, one number for two numbers.

    With ``t = sqrt(df) * tan(x)`` Student's density becomes a power of
    ``cos(x)``, and the correlation is ``sin(x)``. NaN for fewer than three
    pairs or a missing correlation.
    """
    shape = np.shape(r)
    r, n = np.atleast_1d(np.asarray(r, float)), np.atleast_1d(np.asarray(n, float))
    out = np.where(np.isnan(r) | ~(n >= 3), np.nan, 0.0)
    some = ~np.isnan(out) & (np.abs(r) < 1)
    angle, df = np.arcsin(np.abs(r[some])), n[some] - 2
    start = np.exp((df - 1) * 0.5 * np.log1p(-r[some] ** 2))
    out[some] = np.minimum(1.0, start * _tail_area(angle, df) / _tail_area(np.zeros_like(angle), df))
    return out.reshape(shape)[()]


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if not df > 0:
        return float("nan")
    return float(correlation_p(1.0 if np.isinf(t) else t / np.sqrt(df + t * t), df + 2))


@F.pandas_udf(T.DoubleType())
def _correlation_p_udf(r: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series(correlation_p(r, n))


def correlation_p_value(r: Column, n: Column) -> Column:
    p = _correlation_p_udf(r.cast("double"), n.cast("double"))
    return F.when(~F.isnan(p), p)

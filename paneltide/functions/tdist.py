"""Student's t distribution, for regression inference.

Helpers that run inside the one task that solves the normal equations from a row
of aggregated moments. With t = sqrt(df) tan(angle), the density is proportional
to a power of the angle's cosine, so a tail is a smooth integral over a finite
range. Quantiles invert the distribution by bisection.
"""

from __future__ import annotations

import math

import numpy as np


NODES, WEIGHTS = np.polynomial.legendre.leggauss(20)
MOST_TAILS = 500  # computed at once, which bounds the memory for the panels


def _cosine_tails(angles: np.ndarray, power: float) -> np.ndarray:
    """Integrals of (cos x / cos angle)^power for x from each angle to a right angle, by Gauss-Legendre panels.

    Each range ends where the integrand has fallen to e^-60.
    """
    lowest = np.cos(angles)
    ends = np.arccos(lowest * math.exp(-60.0 / power)) if power > 0 else np.full(len(angles), math.pi / 2)
    edges = np.linspace(angles, ends, 33, axis=1)
    half = np.diff(edges, axis=1)[:, :, None] / 2
    x = edges[:, :-1, None] + half * (1 + NODES)
    values = np.exp(power * np.log(np.maximum(np.cos(x), 1e-300) / lowest[:, None, None]))
    return (half * WEIGHTS * values).sum(axis=(1, 2))


def t_two_sided_ps(t: np.ndarray, df: float) -> np.ndarray:
    """P(|T| >= |t|) for each t, with T of Student's t distribution with ``df`` degrees of freedom (1 or more)."""
    out = np.where(np.isinf(t), 0.0, np.nan)
    if df <= 0:
        return np.full(len(t), np.nan)
    whole = math.lgamma(0.5) + math.lgamma(df / 2) - math.lgamma((df + 1) / 2)
    finite = np.flatnonzero(np.isfinite(t))
    for at in range(0, len(finite), MOST_TAILS):
        some = finite[at : at + MOST_TAILS]
        angles = np.arctan(np.abs(t[some]) / math.sqrt(df))
        scale = np.exp((df - 1) * np.log(np.cos(angles)) - whole)
        out[some] = np.minimum(1.0, 2 * scale * _cosine_tails(angles, df - 1))
    return out


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom (1 or more)."""
    return float(t_two_sided_ps(np.array([t], float), df)[0])


def t_cdf(t: float, df: float) -> float:
    tail = 0.5 * t_two_sided_p(t, df)
    return 1.0 - tail if t >= 0 else tail


def t_quantile(prob: float, df: float) -> float:
    """The ``prob`` quantile of Student's t with ``df`` degrees of freedom."""
    if not 0.0 < prob < 1.0 or df <= 0:
        return float("nan")
    if prob == 0.5:
        return 0.0
    if prob < 0.5:
        return -t_quantile(1.0 - prob, df)
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < prob:
        hi *= 2.0
        if hi > 1e12:
            return float("inf")
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < prob:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)

"""Small numeric helpers: chi-square quantiles, harmonic path lengths, knee finding.

These run on model-sized inputs on the Spark driver (a handful of numbers).
"""

from __future__ import annotations

import math

EULER_GAMMA = 0.5772156649015329


def average_path_length(m: float) -> float:
    """Expected path length of an unsuccessful search in a binary tree of m points."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


def _lower_gamma_regularized(s: float, x: float) -> float:
    """P(s, x) by series for x < s + 1, by continued fraction otherwise."""
    if x <= 0:
        return 0.0
    gln = math.lgamma(s)
    if x < s + 1.0:
        term = total = 1.0 / s
        a = s
        for _ in range(1000):
            a += 1.0
            term *= x / a
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return total * math.exp(-x + s * math.log(x) - gln)
    b = x + 1.0 - s
    c = 1.0 / 1e-300
    d = 1.0 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - s)
        b += 2.0
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return 1.0 - math.exp(-x + s * math.log(x) - gln) * h


def chi2_cdf(x: float, dof: int) -> float:
    return _lower_gamma_regularized(dof / 2.0, x / 2.0)


def chi2_ppf(q: float, dof: int) -> float:
    """Quantile of the chi-square distribution by bisection on the CDF."""
    lo, hi = 0.0, max(1.0, float(dof))
    while chi2_cdf(hi, dof) < q:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if chi2_cdf(mid, dof) < q:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def knee(xs: list[float], ys: list[float], sensitivity: float = 2.0) -> float | None:
    """Knee of a convex, decreasing curve (Satopaa et al., 2011), or None.

    The curve is normalised to the unit square and flipped so the knee is a
    local maximum of the difference curve; a maximum counts once the
    difference falls below its threshold before the next maximum.
    """
    n = len(xs)
    if n < 3:
        return None
    x0, x1 = min(xs), max(xs)
    y0, y1 = min(ys), max(ys)
    if x1 == x0 or y1 == y0:
        return None
    xn = [(x - x0) / (x1 - x0) for x in xs]
    yn = [(y - y0) / (y1 - y0) for y in ys]
    # Convex and decreasing: flip y so the knee shows as a maximum of y - x.
    yn = [1.0 - y for y in yn]
    diff = [y - x for x, y in zip(xn, yn)]
    maxima = [i for i in range(1, n - 1) if diff[i] >= diff[i - 1] and diff[i] > diff[i + 1]]
    if not maxima:
        return None
    step = sum(xn[i + 1] - xn[i] for i in range(n - 1)) / (n - 1)
    found = None
    for idx, m in enumerate(maxima):
        threshold = diff[m] - sensitivity * step
        end = maxima[idx + 1] if idx + 1 < len(maxima) else n
        for j in range(m + 1, end):
            if diff[j] < threshold:
                found = xs[m]
                break
        if found is not None:
            break
    return found

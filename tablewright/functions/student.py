"""Tail probability of Student's t distribution, for a statistic aggregated in Spark."""

import math

MAX_TERMS = 100_000
TOLERANCE = 1e-15
# Above this threshold, subtracting log-gamma values is less accurate than the asymptotic expansion.
LARGE_SHAPE = 1e4


def two_sided_p_value(t_stat: float, dof: int) -> float:
    """Return P(|T| >= |t_stat|), the regularised incomplete beta function at dof / (dof + t^2)."""
    ratio, shape = t_stat * t_stat / dof, dof / 2
    if ratio == 0:
        return 1.0
    x = 1 / (1 + ratio)
    one_minus_x = ratio / (1 + ratio)
    prefactor = math.exp(
        -shape * math.log1p(ratio) + math.log(one_minus_x) / 2 - _log_beta_half(shape)
    )
    if one_minus_x * (shape + 2.5) > 1.5:
        return prefactor / (shape * _continued_fraction(shape, 0.5, x))
    return 1 - prefactor / (0.5 * _continued_fraction(0.5, shape, one_minus_x))


def _log_beta_half(shape: float) -> float:
    """Compute the log-beta function ln B(shape, 1/2)."""
    if shape < LARGE_SHAPE:
        return math.lgamma(0.5) + math.lgamma(shape) - math.lgamma(shape + 0.5)
    return math.lgamma(0.5) - math.log(shape) / 2 + 1 / (8 * shape)


def _continued_fraction(a: float, b: float, x: float) -> float:
    """Evaluate 1 + d1 / (1 + d2 / ...) from DLMF 8.17.22 using Lentz's method."""
    value, numer_ratio, denom_ratio = 1.0, 1.0, 0.0
    for term in range(1, MAX_TERMS):
        m = term // 2
        factor = -(a + m) * (a + b + m) if term % 2 else m * (b - m)
        d = factor * x / ((a + term - 1) * (a + term))
        numer_ratio = 1 + d / numer_ratio
        denom_ratio = 1 / (1 + d * denom_ratio)
        value *= numer_ratio * denom_ratio
        if term % 2 and abs(numer_ratio * denom_ratio - 1) < TOLERANCE:
            break
    return value

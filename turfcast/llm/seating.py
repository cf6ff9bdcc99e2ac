"""Sample per-dish table counts in the Pitman-Yor Chinese restaurant process.

The conditional probability that the ``c`` customers of a dish occupy ``t`` tables is proportional to
``S(c, t) * odds ** t``, where ``S`` is the generalised Stirling number for the discount (Teh, 2006).
Sampling ``t`` from this distribution is a blocked Gibbs update of all the dish's customers.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

from turfcast.llm.messages import group_indices_by_label

# Up to this many customers, the probability of every table count is computed. Larger dishes use rejection
# sampling from the same distribution, whose cost does not grow with the customer count.
MAX_TABULATED = 512

# Trapezoid rule parameters for a hyperbolic contour through the saddle point, bent towards the branch cut.
CONTOUR_STEP = 0.07
CONTOUR_NODES = (np.arange(90) + 0.5) * CONTOUR_STEP
CONTOUR_SLOPE = 0.4


def log_stirling_numbers(discount: float, max_count: int) -> np.ndarray:
    """Tabulate ``log S(c, t)`` for up to ``max_count`` customers and tables."""
    log_stirling = np.full((max_count + 1, max_count + 1), -np.inf)
    np.fill_diagonal(log_stirling, 0.0)
    for c in range(1, max_count):
        existing_table_term = log_stirling[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_stirling[c + 1, 1 : c + 1] = np.logaddexp(
            log_stirling[c, :c], existing_table_term
        )
    return log_stirling


def log_scaled_stirling(
    customer_counts: np.ndarray, table_counts: np.ndarray, discount: float
) -> np.ndarray:
    """Compute ``log(S(c, t) / (c - 1)!)`` for large ``c`` without evaluating the recurrence.

    For a discount ``d``, the coefficient of ``z ** (c - 1)`` in ``(1 - (1 - z) ** d) ** (t - 1) * (1 - z) ** (d - 1)``
    is ``(t - 1)! * d ** (t - 1)`` times that ratio. The coefficient is computed with Cauchy's integral formula.
    """
    n_customers = customer_counts[..., None]
    extra_tables = table_counts[..., None] - 1

    def mean_table_size(ratio: np.ndarray) -> np.ndarray:
        return discount * ratio / np.expm1(discount * np.log1p(ratio))

    ratio = _find_saddle_point(
        lambda ratio: extra_tables * mean_table_size(ratio), n_customers
    )
    mean = mean_table_size(ratio)
    width = (
        extra_tables * mean * (1 + (1 - discount) * ratio - mean) + ratio * (1 + ratio)
    ) ** -0.5
    angle_fraction = np.tanh(width * np.sinh(CONTOUR_NODES) / np.pi)
    angle = np.pi * angle_fraction
    jacobian = width * np.cosh(CONTOUR_NODES) * (1 - angle_fraction**2)
    hypotenuse = np.hypot(width, angle)
    log_z = 1j * angle - np.log1p(1 / ratio) + CONTOUR_SLOPE * (hypotenuse - width)
    log_one_minus_z = _log_complement(log_z)
    log_integrand = (
        extra_tables * _log_complement(discount * log_one_minus_z)
        + (discount - 1) * log_one_minus_z
        - (n_customers - 1) * log_z
    )
    log_scale = log_integrand.real.max(axis=-1)
    terms = (
        np.exp(log_integrand - log_scale[..., None])
        * (1j + CONTOUR_SLOPE * angle / hypotenuse)
        * jacobian
    )
    log_coefficient = log_scale + np.log(terms.imag.sum(axis=-1) * CONTOUR_STEP / np.pi)
    return (
        log_coefficient
        - np.vectorize(math.lgamma)(table_counts)
        - (table_counts - 1) * math.log(discount)
    )


def sample_table_counts(
    customer_counts: np.ndarray,
    odds: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample one table count per dish: zero if it has no customers, otherwise at least one."""
    log_odds = np.log(np.maximum(odds, np.finfo(float).tiny))
    is_large = customer_counts > MAX_TABULATED
    small_counts = np.where(is_large, 0, customer_counts)
    table_counts = np.minimum(customer_counts, 1)
    log_stirling = log_stirling_numbers(discount, small_counts.max(initial=1))
    for n_customers, dish_indices in group_indices_by_label(small_counts):
        if n_customers > 1:
            log_weights = log_stirling[n_customers, 1 : n_customers + 1] + np.outer(
                log_odds[dish_indices], np.arange(n_customers)
            )
            table_counts[dish_indices] += _sample_categorical(log_weights, rng)
    if is_large.any():
        table_counts[is_large] = _rejection_sample(
            customer_counts[is_large], log_odds[is_large], discount, rng
        )
    return table_counts


def _rejection_sample(
    customer_counts: np.ndarray,
    log_odds: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts by rejection from a piecewise geometric envelope.

    The log weights are concave in ``t`` (Kurtz, 1972), so a chord extended past its endpoints is an upper bound.
    Three knots around the mode define two chords, which bound the four segments of the range 1 to ``c``.
    """
    knots = _find_envelope_knots(customer_counts, log_odds, discount)

    def compute_log_weights(
        dish_indices: np.ndarray, table_counts: np.ndarray
    ) -> np.ndarray:
        odds_term = (table_counts - knots[dish_indices, 1:2]) * log_odds[
            dish_indices, None
        ]
        return (
            log_scaled_stirling(
                customer_counts[dish_indices, None], table_counts, discount
            )
            + odds_term
        )

    pending = np.arange(len(customer_counts))
    table_counts = np.empty_like(customer_counts)
    knot_log_weights = compute_log_weights(pending, knots)
    slopes = (np.diff(knot_log_weights) / np.diff(knots))[:, [0, 1, 0, 1]]
    edges = np.column_stack(
        [np.ones_like(customer_counts), knots + [1, 1, 0], customer_counts + 1]
    )
    segment_modes = np.where(slopes > 0, edges[:, 1:] - 1, edges[:, :-1])
    log_maxima = knot_log_weights[:, [0, 1, 1, 2]] + slopes * (
        segment_modes - knots[:, [0, 1, 1, 2]]
    )
    decay_rates = np.maximum(np.abs(slopes), np.finfo(float).tiny)
    truncation_terms = np.expm1(-decay_rates * np.diff(edges))
    log_masses = log_maxima + np.log(truncation_terms / np.expm1(-decay_rates))
    while n_pending := len(pending):
        segment = pending, _sample_categorical(log_masses[pending], rng)
        offsets = (
            -np.log1p(rng.random(n_pending) * truncation_terms[segment])
            / decay_rates[segment]
        ).astype(np.int64)
        table_counts[pending] = segment_modes[segment] + np.where(
            slopes[segment] > 0, -offsets, offsets
        )
        envelope_gap = (
            log_maxima[segment]
            - decay_rates[segment] * offsets
            - compute_log_weights(pending, table_counts[pending, None])[:, 0]
        )
        pending = pending[rng.exponential(size=n_pending) < envelope_gap]
    return table_counts


def _find_envelope_knots(
    customer_counts: np.ndarray, log_odds: np.ndarray, discount: float
) -> np.ndarray:
    """Return the approximate mode and a knot on each side. Knots affect sampling speed, not the distribution."""

    def expected_customers(ratio: np.ndarray) -> np.ndarray:
        return np.exp(log_odds + np.log(ratio) - discount * np.log1p(ratio))

    ratio = _find_saddle_point(expected_customers, customer_counts - 1)
    extra_tables = -np.exp(log_odds) * np.expm1(-discount * np.log1p(ratio)) / discount
    mean = expected_customers(ratio)
    variance = extra_tables - mean**2 / (
        mean * (1 + (1 - discount) * ratio) + ratio * (1 + ratio)
    )
    spacing = 2 + np.rint(1.5 * np.sqrt(np.maximum(variance, 0)))
    centre = np.clip(1 + np.rint(extra_tables), 1 + spacing, customer_counts - spacing)
    return np.column_stack([centre - spacing, centre, centre + spacing]).astype(
        np.int64
    )


def _find_saddle_point(
    expected_customers: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    """Solve ``expected_customers(ratio) + ratio = target`` for ``ratio = z / (1 - z)`` by log-space bisection."""
    log_upper = np.log(target)
    for step in 700 * 0.5 ** np.arange(1, 57):
        ratio = np.exp(log_upper - step)
        log_upper = log_upper - step * (expected_customers(ratio) + ratio > target)
    return np.exp(log_upper)


def _log_complement(log_z: np.ndarray) -> np.ndarray:
    """Compute ``log(1 - z)`` from a complex ``log z``. Numerically stable for ``z`` near both 0 and 1."""
    result = np.log(-np.expm1(log_z))
    is_small = log_z.real < -1
    small_z = np.exp(log_z[is_small])
    result[is_small] = -2 * np.arctanh(small_z / (2 - small_z))
    return result


def _sample_categorical(
    log_weights: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample one category index per row of log weights."""
    weights = np.exp(log_weights - log_weights.max(axis=1, keepdims=True))
    probabilities = weights / weights.sum(axis=1, keepdims=True)
    return (
        np.cumsum(probabilities[:, :-1], axis=1) < rng.random((len(log_weights), 1))
    ).sum(axis=1)

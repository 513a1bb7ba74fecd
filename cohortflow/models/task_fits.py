"""NumPy matrix operations and small model fits that run inside Spark tasks on pre-aggregated data.

This module imports nothing from the package and is pickled by value with the tasks, so executors
need only NumPy, pandas and Arrow.
"""

import sys
from collections.abc import Sequence
from math import isqrt

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gram matrices retain half the precision of their inputs, so smaller relative singular values are rounding noise.
_RESOLUTION = 1e-7


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit reaches its iteration limit without converging."""


def fit_power_curves(curves: np.ndarray, grid_size: int = 257) -> dict[str, np.ndarray]:
    """Fit ``level * (k + 1)**exponent`` to each row by least squares, with ``exponent`` in [0, 1].

    The optimal level for a given exponent has a closed form, so only the exponent is searched: a grid
    search locates the best region, and three-point parabolic interpolation refines the optimum.
    """
    days = np.arange(1, curves.shape[1] + 1)
    grid, step = np.linspace(0, 1, grid_size, retstep=True)
    grid_basis = days ** grid[:, None]
    scores = (curves @ grid_basis.T) ** 2 / (grid_basis**2).sum(axis=1)

    best_index = scores.argmax(axis=1)
    centre = best_index.clip(1, grid_size - 2)
    left, middle, right = (
        scores[np.arange(len(curves)), centre + offset] for offset in (-1, 0, 1)
    )
    curvature = left - 2 * middle + right
    shift = np.divide(
        left - right,
        2 * curvature,
        out=(best_index - centre).astype(float),
        where=curvature < 0,
    )
    exponent = (grid[centre] + step * shift.clip(-1, 1)).clip(0, 1)

    basis = days ** exponent[:, None]
    dot_product = (curves * basis).sum(axis=1)
    level = dot_product / (basis**2).sum(axis=1)
    return {
        "level": level,
        "exponent": exponent,
        "explained": level * dot_product / (curves**2).sum(axis=1),
    }


def compute_gram_matrices(
    days: np.ndarray,
    spend: np.ndarray,
    decay_rates: Sequence[float],
    half_saturations: Sequence[float],
) -> np.ndarray:
    """Compute the Gram matrices for one block of a market's days at each hyperparameter combination.

    Each row of ``days`` holds a day offset within the block, a holdout flag and the day's variables. Each row of
    ``spend`` holds a day offset, a network index and one adstock increment per decay rate.

    The result has one row per combination, ordered by decay rate, then half-saturation. Each row is the lower triangle
    of the Gram matrix of the variables and saturated adstock features, with training and holdout entries interleaved.
    """
    day_offsets, (spend_offsets, network_indices) = (
        days[:, 0].astype(int),
        spend[:, :2].astype(int).T,
    )
    adstock = np.zeros(
        (
            spend_offsets.max(initial=day_offsets.max()) + 1,
            network_indices.max(initial=-1) + 1,
            len(decay_rates),
        )
    )
    np.add.at(adstock, (spend_offsets, network_indices), spend[:, 2:])
    for lag in 2 ** np.arange(len(adstock).bit_length()):
        adstock[lag:] += adstock[:-lag] * np.power(decay_rates, lag)
    media_features = (
        level / (level + half_saturation)
        for level in adstock[day_offsets].transpose(2, 0, 1)
        for half_saturation in half_saturations
    )
    variables = np.stack([np.hstack([days[:, 2:], media]) for media in media_features])
    splits = (variables[:, days[:, 1] == held_out] for held_out in (0, 1))
    grams = np.stack([split.transpose(0, 2, 1) @ split for split in splits], axis=-1)
    return grams[:, np.tri(grams.shape[1], dtype=bool)].reshape(len(grams), -1)


def solve_uplift(
    block_grams: Sequence[np.ndarray], num_controls: int
) -> dict[str, np.ndarray | float]:
    """Fit one market and hyperparameter combination from the per-block output of :func:`compute_gram_matrices`.

    The variables are ``num_controls`` baseline terms (the first seven are weekday indicators), then installs, then
    each network's saturated adstock; a block may omit trailing networks. ``holdout_error`` and ``baseline_error``
    are the holdout sums of squared errors of models fitted on the training days only. Returns an empty dict if
    there are too few days.
    """
    totals = np.zeros(max(map(len, block_grams)))
    for block in block_grams:
        totals[: len(block)] += block
    size = isqrt(len(totals))
    grams, (rows, columns) = np.zeros((2, size, size)), np.tril_indices(size)
    grams[:, rows, columns] = grams[:, columns, rows] = totals.reshape(-1, 2).T
    training_gram = grams[0]
    full_gram = grams.sum(axis=0)
    num_days = full_gram[:7, :7].sum()
    exposure = full_gram[:7, num_controls + 1 :].sum(axis=0)

    # Reduce the baseline's dimension where its terms are nearly collinear over the observed days.
    singular_values, singular_vectors = _truncated_svd(
        full_gram[:num_controls, :num_controls], 0.01
    )
    basis = singular_vectors / singular_values
    if num_days <= basis.shape[1] + 1:
        return {}

    controls, media, target = _factorise_gram_matrix(training_gram, basis)
    weights, effects = _fit_nonnegative_effects(controls, media, target)
    baseline_weights = _fit_nonnegative_effects(controls, media[:, :0], target)[0]
    full_factors = _factorise_gram_matrix(full_gram, basis)
    return {
        "holdout_error": _squared_error(grams[1], basis @ weights, effects),
        "baseline_error": _squared_error(
            grams[1], basis @ baseline_weights, np.zeros_like(effects)
        ),
        "uplift_installs": _fit_nonnegative_effects(*full_factors)[1] * exposure,
        "standard_error": _standard_errors(*full_factors, num_days) * exposure,
    }


def _squared_error(gram: np.ndarray, weights: np.ndarray, effects: np.ndarray) -> float:
    # Use extended precision where available to limit cancellation error between large terms.
    residual_coefficients = np.concatenate(
        [weights, [-1], effects], dtype=np.longdouble
    )
    return max(float(residual_coefficients @ gram @ residual_coefficients), 0.0)


def _truncated_svd(gram: np.ndarray, rcond: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values and right singular vectors of X, where ``gram = X.T @ X``.

    Only singular values greater than ``rcond`` times the largest are kept.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    above_cutoff = eigenvalues > rcond**2 * eigenvalues[-1]
    return np.sqrt(eigenvalues[above_cutoff]), eigenvectors[:, above_cutoff]


def _factorise_gram_matrix(
    gram: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorise ``gram`` into compact control, media and target arrays that give the same fit as the daily data."""
    scale = np.sqrt(np.diag(gram))
    num_controls = len(basis)
    divisor = np.where(scale > 0, scale, 1)
    singular_values, singular_vectors = _truncated_svd(
        gram / np.outer(divisor, divisor), _RESOLUTION
    )
    factor = (singular_vectors * singular_values).T * scale
    return (
        factor[:, :num_controls] @ basis,
        factor[:, num_controls + 1 :],
        factor[:, num_controls],
    )


def _fit_nonnegative_effects(
    controls: np.ndarray,
    media: np.ndarray,
    target: np.ndarray,
    shrinkage: float = 0.05,
    sweeps: int = 100_000,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit least-squares coefficients, unconstrained for ``controls`` and non-negative for ``media``.

    The controls are projected out first. The media effects are then fitted by coordinate descent with
    a ridge penalty, which distributes an effect across correlated features.
    """
    pseudoinverse = np.linalg.pinv(controls, _RESOLUTION)
    media_residuals = media - controls @ (pseudoinverse @ media)
    gram = media_residuals.T @ media_residuals
    xty = media_residuals.T @ target
    informative_indices = np.flatnonzero(np.diag(gram) > 1e-9 * (media**2).sum(axis=0))
    gram[np.diag_indices_from(gram)] *= 1 + shrinkage

    effects = np.zeros(media.shape[1])
    for _ in range(sweeps):
        previous_effects = effects.copy()
        for j in informative_indices:
            effects[j] = max(
                0.0, effects[j] + (xty[j] - gram[j] @ effects) / gram[j, j]
            )
        if np.abs(effects - previous_effects).sum() <= 1e-10 * effects.sum():
            return pseudoinverse @ (target - media @ effects), effects
    raise ConvergenceError(f"The effects still moved after {sweeps} sweeps.")


def _standard_errors(
    controls: np.ndarray, media: np.ndarray, target: np.ndarray, num_days: float
) -> np.ndarray:
    """Return the OLS standard error of each media coefficient, or NaN if there are no residual degrees of freedom."""
    design = np.column_stack([controls, media])
    pseudoinverse = np.linalg.pinv(design, _RESOLUTION)
    residuals = target - design @ (pseudoinverse @ target)
    degrees_of_freedom = num_days - design.shape[1]
    variance = (
        residuals @ residuals / degrees_of_freedom if degrees_of_freedom > 0 else np.nan
    )
    return np.sqrt(variance * (pseudoinverse[controls.shape[1] :] ** 2).sum(axis=1))

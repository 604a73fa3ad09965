"""Brute-force, single-machine reference implementations for job logic that can't be expressed in SQL."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime

import numpy as np


def log_loss(margins: np.ndarray, labels: np.ndarray) -> float:
    """Return the summed log loss, using the natural logarithm."""
    return float(np.sum(np.logaddexp(0, margins) - labels * margins))


def compute_margins(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the linear model's margins. ``weights[0]`` is the intercept."""
    return weights[0] + vectors @ weights[1:]


def fit_logistic_weights(
    vectors: np.ndarray, labels: np.ndarray, penalty: float = 0.0
) -> np.ndarray:
    """Return the intercept and coefficients minimising log loss + ``penalty`` / 2 * sum of squared coefficients."""
    design = np.column_stack([np.ones(len(labels)), vectors])
    ridge = np.diag([0.0, *[penalty] * vectors.shape[1]])
    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + ridge
        weights -= (
            0.5
            * np.linalg.lstsq(
                hessian, design.T @ (probabilities - labels) + ridge @ weights
            )[0]
        )
    return weights


def recover_weights(vectors: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Recover logistic regression weights from predicted probabilities. Fail if no weights reproduce them."""
    unsaturated = (probabilities > 1e-6) & (probabilities < 1 - 1e-6)
    design = np.column_stack([np.ones(len(vectors)), vectors])[unsaturated]
    unsaturated_probs = probabilities[unsaturated]
    weights = np.linalg.lstsq(
        design, np.log(unsaturated_probs / (1 - unsaturated_probs))
    )[0]
    np.testing.assert_allclose(
        1 / (1 + np.exp(-compute_margins(vectors, weights))), probabilities, atol=1e-8
    )
    return weights


def compute_f1(labels: np.ndarray, predictions: np.ndarray) -> float:
    """Return the F1 score of the fraud class, or 0 if it is undefined."""
    return 2 * np.sum(labels * predictions) / max(labels.sum() + predictions.sum(), 1)


def compute_aucs(labels: np.ndarray, margins: np.ndarray) -> tuple[float, float]:
    """Return the ROC and precision-recall AUCs by the trapezoidal rule, using each distinct margin as a threshold."""
    _, ranks = np.unique(-margins, return_inverse=True)
    tp, fp = (
        np.append(0, np.cumsum(np.bincount(ranks, class_mask)))
        for class_mask in (labels, 1 - labels)
    )
    precision = tp[1:] / (tp + fp)[1:]
    precision = np.append(precision[0], precision)
    roc_auc = np.diff(fp) @ (tp[1:] + tp[:-1]) / (2 * tp[-1] * fp[-1])
    return roc_auc, np.diff(tp) @ (precision[1:] + precision[:-1]) / (2 * tp[-1])


def compute_bootstrap_f1(
    labels: np.ndarray,
    predictions_by_model: Iterable[np.ndarray],
    replicates: int = 6_000,
) -> np.ndarray:
    """Return bootstrap F1 scores, one column per model, by explicitly resampling rows with replacement."""
    rng = np.random.default_rng(1)
    all_predictions = list(predictions_by_model)
    resamples = (rng.integers(len(labels), size=len(labels)) for _ in range(replicates))
    return np.array(
        [
            [
                compute_f1(labels[indices], predictions[indices])
                for predictions in all_predictions
            ]
            for indices in resamples
        ]
    )


def student_t_cdf(t: float, dof: int) -> float:
    """Compute the CDF of Student's t-distribution by numerically integrating its density."""
    x = np.sinh(np.linspace(0, math.asinh(t), 400_001))
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    density = np.exp(log_norm - (dof + 1) / 2 * np.log1p(x * x / dof))
    return 0.5 + float(np.sum((density[1:] + density[:-1]) / 2 * np.diff(x)))


def get_covering_start_dates(
    reports: Iterable[tuple],
    entity_id: int | None,
    timestamp: datetime | None,
    window_days: int,
) -> list[date]:
    """Return the distinct start dates of the entity's ``(start_date, id)`` reports whose window covers a payment."""
    if entity_id is None or timestamp is None:
        return []
    return sorted(
        {
            start
            for start, reported_id in reports
            if reported_id == entity_id
            and start
            and 0 <= (timestamp.date() - start).days < window_days
        }
    )


def count_stolen_per_date(start_dates_by_payment: Iterable[list[date]]) -> Counter:
    """Count stolen payments per start date as a third of the payments it covers, rounded down."""
    return +Counter(
        {
            day: count // 3
            for day, count in Counter(
                day for dates in start_dates_by_payment for day in dates
            ).items()
        }
    )

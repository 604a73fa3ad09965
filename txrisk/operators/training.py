"""Train unweighted logistic regression models, with an intercept, on all rows labelled 0 or 1.

Training uses Newton's method with one aggregation per iteration, halving any step that increases the loss. It is
warm-started from a small deterministic sample, so two or three scans usually suffice and nothing is cached.
MLlib's solver would cache the table and scan it about thirty times. Multiple model variants share the same scans.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    posexplode,
)

from txrisk.functions.constants import constant_array
from txrisk.functions.draws import DEFAULT_SEED, uniform_draw
from txrisk.functions.statistics import log_loss, probability
from txrisk.functions.vectors import get_vector_elements, unpack_vector
from txrisk.models import LogisticModel
from txrisk.operators.features import fit_scaler, standardize
from txrisk.schemas import FEATURES, SCALED_FEATURES, TRANSACTION_KEY, VECTOR_COL

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100
TOLERANCE = 1e-6

# Approximate warm-start sample size per class. It affects the number of scans, but not the final solution.
WARM_START_ROWS = 20_000

_TERMS = ("1", *SCALED_FEATURES)
_UPPER_TRIANGLE = np.triu_indices(len(_TERMS))


class SingleClassError(ValueError):
    """Raised when the training data has no fraud rows or no genuine rows, so no finite solution exists."""


@dataclass(frozen=True)
class ModelVariant:
    """Model config: inverse regularisation strength ``c``, excluded features ``without`` and SQL filter ``rows``."""

    c: float | None = None
    without: tuple[str, ...] = ()
    rows: str = "true"


class FitResult(NamedTuple):
    """A fitted model with its training row count and mean training log loss."""

    model: LogisticModel
    n_rows: int
    log_loss: float


def fit_logistic(
    train_df: DataFrame,
    c: float | None = None,
    key_cols: Sequence[str] = TRANSACTION_KEY,
    warm_start_rows: int = WARM_START_ROWS,
) -> LogisticModel:
    """Fit a logistic regression that predicts ``tx_fraud`` from ``scaled_features``.

    ``key_cols`` identify each row, which makes the result independent of the file layout.
    Without ``c`` the fit is unregularised. With it, the objective is the total log loss plus the sum of squared
    coefficients divided by ``2 * c``; the intercept is never penalised.
    """
    return fit_variants(train_df, [ModelVariant(c)], key_cols, warm_start_rows)[0].model


def fit_unscaled(train_df: DataFrame) -> LogisticModel:
    """Fit an unregularised model that accepts unscaled feature columns, as required by the scoring service."""
    scaler = fit_scaler(train_df)
    return fit_logistic(standardize(train_df, scaler)).for_unscaled_inputs(
        scaler.means, scaler.stddevs
    )


def fit_variants(
    train_df: DataFrame,
    variants: Sequence[ModelVariant],
    key_cols: Sequence[str] = TRANSACTION_KEY,
    warm_start_rows: int = WARM_START_ROWS,
) -> list[FitResult]:
    """Fit each variant as in :func:`fit_logistic`, sharing scans until the slowest one converges."""
    labelled_df = train_df.filter("tx_fraud IN (0, 1)").select(
        "tx_fraud",
        *unpack_vector(VECTOR_COL),
        uniform_draw(DEFAULT_SEED, "start", *key_cols).alias("draw"),
        array(*(expr(f"({variant.rows}) IS TRUE") for variant in variants)).alias(
            "belongs"
        ),
    )
    # Leverage bounds a row's influence on the weights: the L2 norm of its vector, including the intercept term.
    labelled_df = labelled_df.withColumn(
        "leverage", expr(f"sqrt({' + '.join(f'{term} * {term}' for term in _TERMS)})")
    )
    class_counts, leverage_sums = _class_totals(labelled_df, len(variants))
    sample = _WeightedSample(labelled_df, leverage_sums.max(axis=0), warm_start_rows)

    optimizers = [
        _OptimizerState(variant, *counts)
        for variant, counts in zip(variants, class_counts, strict=True)
    ]
    for variant_idx, (variant, counts) in enumerate(
        zip(variants, class_counts, strict=True)
    ):
        optimizers[variant_idx].trial = sample.optimum(
            variant_idx, _OptimizerState(variant, *counts)
        )
    for _ in range(MAX_ITERATIONS):
        trial_weights = {
            variant_idx: optimizer.trial
            for variant_idx, optimizer in enumerate(optimizers)
            if not optimizer.settled
        }
        if not trial_weights:
            break
        for variant_idx, *derivatives in _compute_loss_derivatives(
            labelled_df, trial_weights
        ):
            optimizers[variant_idx].advance(*derivatives)
    if not all(optimizer.settled for optimizer in optimizers):
        log.warning("A fit had not converged after %d scans.", MAX_ITERATIONS)
    return [optimizer.fit() for optimizer in optimizers]


class _OptimizerState:
    """Newton's method state for one variant, initialised to the intercept-only model."""

    def __init__(self, variant: ModelVariant, non_frauds: int, frauds: int):
        self._rows = int(non_frauds + frauds)
        self._free = np.array(
            [True, *(name not in variant.without for name in FEATURES)]
        )
        penalty = 0.0 if variant.c is None else 1 / (variant.c * self._rows)
        self._penalties = np.array([0.0, *[penalty] * len(FEATURES)])
        class_priors = np.array([non_frauds, frauds]) / self._rows
        self._loss = self._objective = -class_priors @ np.log(class_priors)
        self._best = self.trial = np.array(
            [np.log(frauds / non_frauds), *[0.0] * len(FEATURES)]
        )
        self.settled = False

    def advance(
        self,
        loss: float,
        loss_gradient: Sequence[float],
        hessian_upper: Sequence[float],
    ) -> None:
        """Update the ``trial`` weights, given their mean loss, its gradient and the upper triangle of its Hessian."""
        objective = loss + self._penalties @ self.trial**2 / 2
        if self.trial is not self._best and not objective <= self._objective * (
            1 + 1e-12
        ):
            self.trial = (self.trial + self._best) / 2
            return
        hessian = np.empty((len(_TERMS), len(_TERMS)))
        hessian[_UPPER_TRIANGLE] = hessian.T[_UPPER_TRIANGLE] = hessian_upper
        # A small damping term on the diagonal keeps the weight of a constant feature at 0.
        hessian += np.diag(self._penalties + 1e-12 * (1 + hessian.diagonal()))
        gradient = loss_gradient + self._penalties * self.trial
        step = np.zeros(len(_TERMS))
        step[self._free] = np.linalg.solve(
            hessian[np.ix_(self._free, self._free)], gradient[self._free]
        )
        self._best, self._loss, self._objective, self.trial = (
            self.trial,
            loss,
            objective,
            self.trial - step,
        )
        # The tolerance is relative, but has a floor because the loss keeps decreasing when the classes are separable.
        self.settled = gradient @ step < TOLERANCE * max(objective, 0.01)

    def fit(self) -> FitResult:
        """Return the converged fit, or the best fit so far if not converged."""
        intercept, *coefficients = (self.trial if self.settled else self._best).tolist()
        return FitResult(
            LogisticModel(FEATURES, tuple(coefficients), intercept),
            self._rows,
            float(self._loss),
        )


class _WeightedSample:
    """A stratified sample of about ``rows_per_class`` rows per class, with inverse probability weights.

    Rows are sampled in proportion to their leverage within the class, so rare but influential outliers are included.
    """

    def __init__(
        self, labelled_df: DataFrame, leverage_sums: np.ndarray, rows_per_class: int
    ):
        leverage_share = (
            col("leverage")
            / constant_array(leverage_sums.tolist(), "double")[col("tx_fraud")]
        )
        sampled_df = labelled_df.withColumn(
            "chance", least(leverage_share * rows_per_class, lit(1.0))
        ).filter("draw < chance")
        # The limit is far above the expected sample size and is only reached if many rows share a key.
        sample = (
            sampled_df.orderBy(expr("draw / chance"))
            .limit(4 * rows_per_class + 100)
            .toArrow()
        )
        self._design = np.column_stack(
            [
                np.ones(len(sample)),
                *(sample[name].to_numpy() for name in SCALED_FEATURES),
            ]
        )
        self._labels = sample["tx_fraud"].to_numpy()
        self._weights = 1 / sample["chance"].to_numpy()
        self._belongs = sample["belongs"].to_pylist()

    def optimum(self, variant_idx: int, optimizer: _OptimizerState) -> np.ndarray:
        """Run ``optimizer`` on the variant's sampled rows and return the resulting model weights."""
        mask = np.array([membership[variant_idx] for membership in self._belongs], bool)
        design = self._design[mask]
        labels = self._labels[mask]
        weights = self._weights[mask] / self._weights[mask].sum()
        for _ in range(MAX_ITERATIONS):
            if optimizer.settled:
                break
            margins = design @ optimizer.trial
            probabilities = np.exp(-np.logaddexp(0, -margins))
            loss = weights @ (np.logaddexp(0, margins) - labels * margins)
            hessian = (
                design.T * weights * probabilities * (1 - probabilities)
            ) @ design
            optimizer.advance(
                loss,
                design.T @ (weights * (probabilities - labels)),
                hessian[_UPPER_TRIANGLE],
            )
        return optimizer.trial


def _class_totals(
    labelled_df: DataFrame, n_variants: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row counts and leverage sums by variant and class. Raise if any variant is missing a class."""
    membership_df = labelled_df.select(
        "tx_fraud", "leverage", posexplode("belongs").alias("variant", "member")
    )
    totals_df = (
        membership_df.filter("member")
        .groupBy("variant", "tx_fraud")
        .agg(count("*"), F.sum("leverage"))
    )
    class_counts = np.zeros((n_variants, 2), np.int64)
    leverage_sums = np.zeros((n_variants, 2))
    for variant_idx, label, *totals in totals_df.collect():
        class_counts[variant_idx, label], leverage_sums[variant_idx, label] = totals
    for non_frauds, frauds in class_counts:
        if not frauds or not non_frauds:
            raise SingleClassError(
                f"Training needs both classes, but has {frauds} frauds and {non_frauds} genuine rows."
            )
    return class_counts, leverage_sums


def _compute_loss_derivatives(
    labelled_df: DataFrame, trial_weights: dict[int, np.ndarray]
) -> list:
    """Return each variant's index, mean log loss, gradient and Hessian upper triangle at its trial weights."""
    entries = (
        {"variant": variant_idx, "weights": weights.tolist()}
        for variant_idx, weights in trial_weights.items()
    )
    scored_df = (
        labelled_df.select(
            "*",
            inline(
                constant_array(entries, "struct<variant: int, weights: array<double>>")
            ),
        )
        .filter("belongs[variant]")
        .withColumn(
            "margin",
            expr(" + ".join(f"weights[{i}] * {term}" for i, term in enumerate(_TERMS))),
        )
        .withColumns(
            {
                "p": probability(col("margin")),
                "loss": log_loss(col("margin"), col("tx_fraud")),
            }
        )
        .selectExpr(
            "variant",
            "loss",
            "p - tx_fraud AS miss",
            "p * (1 - p) AS doubt",
            *SCALED_FEATURES,
        )
    )
    gradient_sql = ", ".join(f"sum(miss * {term})" for term in _TERMS)
    hessian_sql = ", ".join(
        f"sum(doubt * {_TERMS[i]} * {_TERMS[j]})"
        for i, j in zip(*_UPPER_TRIANGLE, strict=True)
    )
    totals_df = scored_df.groupBy("variant").agg(
        *map(
            expr,
            (
                "count(*)",
                "sum(loss)",
                f"array({gradient_sql})",
                f"array({hessian_sql})",
            ),
        )
    )
    return [
        (variant_idx, *(np.divide(total, n_rows) for total in totals))
        for variant_idx, n_rows, *totals in totals_df.collect()
    ]


def describe_fit(
    examples_df: DataFrame, model: LogisticModel, c: float | None = None
) -> DataFrame:
    """Return one row per ``term_no`` with its ``coefficient``. Term 0 is the intercept.

    Every row also has the model's mean ``log_loss`` on the labelled examples and the ``objective`` that
    :func:`fit_logistic` minimises for this ``c``.
    """
    penalty = (
        0.0 if c is None else sum(weight**2 for weight in model.coefficients) / (2 * c)
    )
    loss = log_loss(col("margin"), col("tx_fraud"))
    terms = posexplode(lit([model.intercept, *model.coefficients])).alias(
        "term_no", "coefficient"
    )
    return (
        examples_df.filter("tx_fraud IN (0, 1)")
        .withColumn("margin", model.margin(get_vector_elements(VECTOR_COL)))
        .agg(avg(loss).alias("log_loss"), (F.sum(loss) + penalty).alias("objective"))
        .select(terms, "log_loss", "objective")
    )

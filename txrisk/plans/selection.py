"""Regularisation tuning and feature ranking. All fits within a job share their scans of the feature table."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import product
from statistics import mean

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit

from txrisk import schemas
from txrisk.functions.vectors import unpack_vector
from txrisk.operators.curves import compute_curve_aucs, exact_curve
from txrisk.operators.scoring import score_versions
from txrisk.operators.training import (
    SingleClassError,
    ModelVariant,
    fit_logistic,
    fit_variants,
)
from txrisk.plans.features import feature_table
from txrisk.schemas import FEATURES, SCALED_FEATURES, VECTOR_COL
from txrisk.session import run_concurrently
from txrisk.sources.saved_models import save_model
from txrisk.sources.tables import replace_table, create_small_df

C_CANDIDATES = (0.0001, 0.01, 1.0)


def tune_model(
    spark: SparkSession,
    features: str,
    output: str,
    candidates: Sequence[float] = C_CANDIDATES,
    folds: int = 3,
    last_day: date | None = None,
) -> DataFrame:
    """Tune the regularisation parameter by weekly walk-forward validation, then refit on all labelled rows.

    The test weeks end on ``last_day`` (default: the feature table's latest date), and each fold trains on all dates
    before its test week. The candidate ``c`` with the highest mean PR AUC is selected, with ties going to the largest.
    PR AUC is undefined for weeks without fraud, so they are excluded from the mean.
    Overwrites ``comparison`` and ``model`` in the output folder and returns ``comparison``.
    """
    if folds < 1 or not candidates or min(candidates) <= 0:
        raise ValueError(
            "Tuning needs at least one fold and one candidate, and candidates must be positive."
        )
    table = feature_table(spark, features)
    last_day = last_day or table.mark()
    if last_day is None:
        raise SingleClassError(f"{features} has no rows to train on.")
    trials = list(product(sorted(set(map(float, candidates))), range(1, folds + 1)))
    cutoffs = [last_day - timedelta(weeks=folds - fold + 1) for _, fold in trials]
    variants = [
        ModelVariant(c, rows=f"tx_date <= DATE '{cutoff}'")
        for (c, _), cutoff in zip(trials, cutoffs, strict=True)
    ]
    fits = fit_variants(table.read(until=max(cutoffs)), variants)

    scored_df = score_versions(
        table.read(min(cutoffs), last_day),
        dict(enumerate(fit.model for fit in fits)),
        VECTOR_COL,
    )
    test_df = scored_df.filter(
        datediff("tx_date", lit(cutoffs)[col("model_version")]).between(1, 7)
    )
    aucs = compute_curve_aucs(
        exact_curve(test_df, "model_version"), "model_version"
    ).collect()
    test_metrics = {
        row.model_version: dict(
            n_test=row.n_frauds + row.n_genuine, test_pr_auc=row.pr_auc
        )
        for row in aucs
    }
    rows = [
        dict(
            c=c,
            fold=fold,
            n_train=fit.n_rows,
            coefficients=fit.model.coefficients,
            intercept=fit.model.intercept,
        )
        | test_metrics.get(trial_index, dict(n_test=0, test_pr_auc=None))
        for trial_index, ((c, fold), fit) in enumerate(zip(trials, fits, strict=True))
    ]

    def selection_key(c: float) -> tuple[float, float]:
        return (
            mean(
                [
                    row["test_pr_auc"]
                    for row in rows
                    if row["c"] == c and row["test_pr_auc"] is not None
                ]
                or [0]
            ),
            c,
        )

    best_c = max((c for c, _ in trials), key=selection_key)
    save_model(
        spark, fit_logistic(table.read(until=last_day), best_c), f"{output}/model"
    )
    comparison_df = create_small_df(
        spark, (row | {"chosen": row["c"] == best_c} for row in rows), schemas.TUNING
    )
    return replace_table(comparison_df, f"{output}/comparison")


def rank_features(spark: SparkSession, features: str, ranking: str) -> DataFrame:
    """Rank features by drop-column importance: the increase in mean log loss when refitting without each one.

    A feature can look unimportant because a correlated feature carries the same signal, so the ``ranking`` table
    also reports the most strongly correlated feature for each. Ties go to the lower feature number, and constant
    features have zero correlation.
    """
    labelled_df = feature_table(spark, features).read().filter("tx_fraud IN (0, 1)")
    variants = [ModelVariant(), *(ModelVariant(without=(name,)) for name in FEATURES)]
    (full_fit, *reduced_fits), correlations = run_concurrently(
        spark,
        lambda: fit_variants(labelled_df, variants),
        lambda: _correlations(labelled_df),
    )
    importances = [fit.log_loss - full_fit.log_loss for fit in reduced_fits]
    indices = range(len(FEATURES))
    ranked_indices = sorted(indices, key=lambda i: -importances[i])

    def build_ranking_row(i: int) -> dict:
        most_correlated = max(
            (j for j in indices if j != i), key=lambda j: abs(correlations[i, j])
        )
        return dict(
            feature_no=i + 1,
            full_loss=full_fit.log_loss,
            loss_without=reduced_fits[i].log_loss,
            importance=importances[i],
            importance_rank=ranked_indices.index(i) + 1,
            closest_feature=most_correlated + 1,
            closest_correlation=correlations[i, most_correlated],
            label_correlation=correlations[i, -1],
        )

    return replace_table(
        create_small_df(
            spark, map(build_ranking_row, indices), schemas.FEATURE_RANKING
        ),
        ranking,
    )


def _correlations(labelled_df: DataFrame) -> np.ndarray:
    """Compute the Pearson correlation matrix of the features and the label (last index) in a single aggregation."""
    columns = (*SCALED_FEATURES, "tx_fraud")
    upper = np.triu_indices(len(columns))
    covar_exprs = (
        f"coalesce(covar_pop({columns[i]}, {columns[j]}), 0D)"
        for i, j in zip(*upper, strict=True)
    )
    covariances = np.empty((len(columns), len(columns)))
    covariances[upper] = covariances.T[upper] = (
        labelled_df.select(*unpack_vector(VECTOR_COL), "tx_fraud")
        .selectExpr(*covar_exprs)
        .first()
    )
    stddev_products = np.sqrt(np.outer(covariances.diagonal(), covariances.diagonal()))
    return np.divide(
        covariances,
        stddev_products,
        out=np.zeros_like(stddev_products),
        where=stddev_products > 0,
    )

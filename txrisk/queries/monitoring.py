"""Queries for monitoring request model performance on the stored history."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import comparison, curves, metrics
from txrisk.operators.features import compute_batch_features, filter_usable_rows
from txrisk.operators.scoring import (
    fill_missing_versions,
    score,
    score_versions,
    top_alerts,
)
from txrisk.plans import experiments, serving
from txrisk.queries.folder import DataFolder
from txrisk.session import run_concurrently, new_scratch_path
from txrisk.sources.registry import PRODUCTION, REQUEST_MODEL, Registry


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history with the latest model version and return the stored scores."""
    input_paths = DataFolder(spark, data_dir).paths(
        "card_transactions", "model_versions"
    )
    return serving.score_history(spark, *input_paths, new_scratch_path(spark, "scores"))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training job's six metrics for the latest version on the train and test (last three days) splits."""
    input_paths = DataFolder(spark, data_dir).paths(
        "card_transactions", "model_versions"
    )
    return experiments.evaluate_model(
        spark, *input_paths, new_scratch_path(spark, "evaluation")
    )


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and PR AUC for each model version from about 1,000 thresholds."""
    features, registry = _load_inputs(spark, data_dir, reused=True)
    models = registry.models(REQUEST_MODEL)
    aucs = curves.compute_curve_aucs(
        curves.binned_curve(score_versions(features, models), "model_version"),
        "model_version",
    )
    return fill_missing_versions(
        aucs.filter("n_genuine > 0").drop("n_frauds", "n_genuine"), models
    )


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fraud precision, recall and F1 for each model version."""
    return metrics.with_fraud_metrics(
        metrics.confusion_counts(
            _score_history(spark, data_dir), "model_version", "tx_date"
        )
    )


def recall_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and the missed fraud amount per model version and fraud scenario."""
    return metrics.recall_by_scenario(_score_history(spark, data_dir), "model_version")


def t_test_daily_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the production model's mean daily F1 is lower than that of each version."""
    features, registry = _load_inputs(spark, data_dir)
    production = registry.get(REQUEST_MODEL, PRODUCTION)
    return comparison.compare_by_day(
        features, registry.models(REQUEST_MODEL), production.version
    )


def daily_top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's 20 highest-scoring transactions per day, with the precision at each rank."""
    features, registry = _load_inputs(spark, data_dir)
    alerts = top_alerts(score(features, registry.get(REQUEST_MODEL).model))
    return alerts.select(
        "tx_date",
        "alert_rank",
        "transaction_id",
        "margin",
        "tx_fraud",
        "precision_so_far",
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model version's calibration by comparing predicted and observed fraud rates per probability bin."""
    return metrics.calibration(_score_history(spark, data_dir), "model_version")


def _load_inputs(
    spark: SparkSession, data_dir: str, reused: bool = False
) -> tuple[DataFrame, Registry]:
    data = DataFolder(spark, data_dir)
    history = data.read("card_transactions")
    features, registry = run_concurrently(
        spark, lambda: compute_batch_features(history, reused=reused), data.registry
    )
    return filter_usable_rows(features), registry


def _score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    features, registry = _load_inputs(spark, data_dir)
    return score_versions(features, registry.models(REQUEST_MODEL))

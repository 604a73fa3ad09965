"""Queries that evaluate the vector models on the validation set."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from txrisk.models import LogisticModel
from txrisk.operators import bootstrap, comparison, curves, metrics
from txrisk.operators.scoring import (
    fill_missing_versions,
    filter_labelled_vectors,
    score,
    score_versions,
)
from txrisk.queries.folder import DataFolder
from txrisk.schemas import VECTOR_COL
from txrisk.session import new_scratch_path
from txrisk.sources.registry import PRODUCTION, VECTOR_MODEL, Registry
from txrisk.sources.saved_models import save_model


def score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every validation vector with a saved and reloaded copy of the production model."""
    data = DataFolder(spark, data_dir)
    model = save_model(
        spark,
        data.registry().get(VECTOR_MODEL, PRODUCTION).model,
        new_scratch_path(spark, "model"),
    )
    return score(data.read("validation_set"), model, VECTOR_COL).select(
        "sample_id", "margin", "probability", "prediction"
    )


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production and latest models' predictions for the rows labelled as fraud."""
    validation_df, registry = _load_inputs(spark, data_dir)
    production, latest = _get_production_and_latest(registry)
    fraud_df = score(
        score(
            validation_df.filter("tx_fraud = 1"), production, VECTOR_COL, "production_"
        ),
        latest,
        VECTOR_COL,
        "latest_",
    )
    return fraud_df.select(
        "sample_id",
        "production_margin",
        "production_prediction",
        "latest_margin",
        "latest_prediction",
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each model version."""
    return _compute_auc(spark, data_dir).drop("pr_auc")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve for each model version."""
    return _compute_auc(spark, data_dir).select("model_version", "pr_auc")


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version's ROC and precision-recall points at every possible threshold."""
    validation_df, registry = _load_inputs(spark, data_dir)
    latest = registry.get(VECTOR_MODEL)
    return curves.with_rates(
        _compute_curves(validation_df, {latest.version: latest.model})
    ).selectExpr(
        "n_alerts",
        "margin AS threshold",
        "tp",
        "fp",
        "alert_precision",
        "fraud_recall",
        "false_positive_rate",
    )


def best_fbeta_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alert threshold that maximises F-beta for each model version, at three values of beta."""
    validation_df, registry = _load_inputs(spark, data_dir)
    return curves.find_best_thresholds(
        _compute_curves(validation_df, registry.models(VECTOR_MODEL)), "model_version"
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and class-weighted precision, recall and F1 for each model version."""
    return metrics.with_weighted_metrics(_compute_confusion(spark, data_dir)).drop(
        *metrics.CONFUSION_COLUMNS
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class confusion counts, precision, recall and F-scores for each model version."""
    return metrics.class_metrics(_compute_confusion(spark, data_dir))


def bootstrap_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 for the production and latest versions on each of 3,000 paired bootstrap resamples."""
    validation_df, registry = _load_inputs(spark, data_dir)
    production, latest = _get_production_and_latest(registry)
    _, resampled_f1_df = bootstrap.bootstrap_f1(
        validation_df, {"production_f1": production, "latest_f1": latest}
    )
    return resampled_f1_df


def bootstrap_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the latest version's F1 gain over production."""
    validation_df, registry = _load_inputs(spark, data_dir)
    return comparison.gain_interval(
        validation_df, *_get_production_and_latest(registry)
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the promotion test for each model version against production and report the effect sizes."""
    validation_df, registry = _load_inputs(spark, data_dir)
    production = registry.get(VECTOR_MODEL, PRODUCTION)
    return comparison.compare_by_bootstrap(
        validation_df, registry.models(VECTOR_MODEL), production.version
    )


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Registry]:
    data = DataFolder(spark, data_dir)
    return filter_labelled_vectors(data.read("validation_set")), data.registry()


def _get_production_and_latest(
    registry: Registry,
) -> tuple[LogisticModel, LogisticModel]:
    return (
        registry.get(VECTOR_MODEL, PRODUCTION).model,
        registry.get(VECTOR_MODEL).model,
    )


def _compute_curves(
    validation_df: DataFrame, models: Mapping[int, LogisticModel]
) -> DataFrame:
    return curves.exact_curve(
        score_versions(validation_df, models, VECTOR_COL), "model_version"
    )


def _compute_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    validation_df, registry = _load_inputs(spark, data_dir)
    models = registry.models(VECTOR_MODEL)
    auc_df = curves.compute_curve_aucs(
        _compute_curves(validation_df, models), "model_version"
    )
    return fill_missing_versions(auc_df, models, ("n_frauds", "n_genuine"))


def _compute_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    validation_df, registry = _load_inputs(spark, data_dir)
    models = registry.models(VECTOR_MODEL)
    confusion_df = metrics.confusion_counts(
        score_versions(validation_df, models, VECTOR_COL), "model_version"
    )
    return fill_missing_versions(confusion_df, models, metrics.CONFUSION_COLUMNS)

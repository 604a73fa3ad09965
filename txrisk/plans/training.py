"""Model training, evaluation against production, and promotion."""

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from txrisk import schemas
from txrisk.functions.draws import DEFAULT_SEED
from txrisk.operators.comparison import compare_by_bootstrap
from txrisk.operators.curves import exact_curve, build_metric_report
from txrisk.operators.features import filter_usable_rows
from txrisk.operators.point_in_time import point_in_time_features
from txrisk.operators.sampling import HOLDOUT_DAYS, in_last_days, split_stratified
from txrisk.operators.scoring import filter_labelled_vectors, score
from txrisk.operators.training import fit_logistic, fit_unscaled
from txrisk.plans.features import feature_table, publish_validation_set
from txrisk.plans.loading import transaction_store
from txrisk.schemas import VECTOR_COL
from txrisk.sources.registry import PRODUCTION, REQUEST_MODEL, VECTOR_MODEL, Registry
from txrisk.sources.saved_models import load_model, save_model
from txrisk.sources.tables import (
    read_table,
    replace_table,
    materialize_to_scratch,
    create_small_df,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PromotionResult:
    """The result of comparing the latest model version with the production version."""

    production_version: int
    latest_version: int
    production_mean_f1: float
    latest_mean_f1: float
    t_value: float | None
    p_value: float | None
    promoted: bool


def train_model(
    spark: SparkSession,
    features: str,
    output: str,
    seed: int = DEFAULT_SEED,
    until: date | None = None,
) -> DataFrame:
    """Fit a logistic regression on a stratified 70/30 split of the feature table and evaluate it on both splits.

    ``until`` excludes later dates, such as those in the validation set. Overwrites ``model`` and ``metrics``
    in the output folder. Returns the labelled rows with their ``split`` and the scores from the reloaded model.
    """
    split_df = split_stratified(
        feature_table(spark, features).read(until=until), schemas.TRANSACTION_KEY, seed
    )
    model = save_model(
        spark, fit_logistic(split_df.filter("split = 'train'")), f"{output}/model"
    )
    scored_df = score(split_df, model, VECTOR_COL)
    _write_metrics(scored_df, output)
    return scored_df


def _write_metrics(scored_df: DataFrame, output_dir: str) -> None:
    """Write the metrics for both splits.

    An exact curve takes three passes, so the margins are materialised to avoid rescanning the feature vectors.
    """
    margins_df = materialize_to_scratch(scored_df.select("split", "tx_fraud", "margin"))
    replace_table(
        build_metric_report(exact_curve(margins_df, "split"), "split"),
        f"{output_dir}/metrics",
    )


def promote_model(
    spark: SparkSession,
    validation: str,
    registry: str,
    name: str = VECTOR_MODEL,
    seed: int = DEFAULT_SEED,
    report: str | None = None,
) -> PromotionResult:
    """Compare a model's latest version with production by bootstrapped F1, and promote it if it is better.

    Fails if no version is in production. The registry is written only on promotion, after which the latest
    version is the production version and a rerun changes nothing. If ``report`` is set and the two versions
    differ, the result is also written to that table.
    """
    model_registry = Registry(spark, registry)
    production = model_registry.get(name, PRODUCTION)
    latest = model_registry.get(name)
    validation_df = filter_labelled_vectors(
        read_table(spark, validation, schemas.VALIDATION_SET)
    )
    models_by_version = {entry.version: entry.model for entry in (production, latest)}
    comparison_df = compare_by_bootstrap(
        validation_df, models_by_version, production.version, seed=seed
    )
    stats_by_version = {row.model_version: row for row in comparison_df.collect()}
    latest_stats = stats_by_version[latest.version]
    result = PromotionResult(
        production_version=production.version,
        latest_version=latest.version,
        production_mean_f1=stats_by_version[production.version].mean_f1,
        latest_mean_f1=latest_stats.mean_f1,
        t_value=latest_stats.t_value,
        p_value=latest_stats.p_value,
        promoted=latest_stats.promote,
    )
    log.info("%s", result)
    if report and latest != production:
        replace_table(
            create_small_df(spark, [asdict(result)], schemas.PROMOTION_RESULT), report
        )
    if result.promoted:
        model_registry.promote(name, latest.version)
    return result


def retrain(
    spark: SparkSession,
    features: str,
    validation: str,
    registry: str,
    models: str,
    run_id: str,
    name: str = VECTOR_MODEL,
    seed: int = DEFAULT_SEED,
    until: date | None = None,
) -> PromotionResult:
    """Train and register a new model, compare it with production and promote it if it is better.

    ``run_id`` (e.g. the week's date) identifies the registry entry and the run's folder under ``models``,
    where ``model``, ``metrics`` and ``verdict`` are written. A retry with the same ID resumes at the
    comparison if the model was already registered.
    """
    run_dir = f"{models}/{name}/{run_id}"
    if not Registry(spark, registry).registered_by(name, run_id):
        train_model(spark, features, run_dir, seed, until)
        # Reload the registry: training is slow, so a model's stage may have changed in the meantime.
        Registry(spark, registry).register(
            name, load_model(spark, f"{run_dir}/model"), run_id
        )
    return promote_model(spark, validation, registry, name, seed, f"{run_dir}/verdict")


def retrain_with_holdout(
    spark: SparkSession,
    features: str,
    validation: str,
    registry: str,
    models: str,
    run_id: str,
    days: int = HOLDOUT_DAYS,
    seed: int = DEFAULT_SEED,
    last_day: date | None = None,
) -> PromotionResult:
    """Train and register a model with the most recent days held out, then use the holdout to decide on promotion.

    The holdout spans ``days`` days ending on ``last_day`` (default: the feature table's latest date) and overwrites
    the ``validation`` table. Its labels are never used for training. See ``retrain`` for outputs and retry behaviour.
    """
    train_cutoff = publish_validation_set(spark, features, validation, days, last_day)
    return retrain(
        spark,
        features,
        validation,
        registry,
        models,
        run_id,
        seed=seed,
        until=train_cutoff,
    )


def train_request_model(
    spark: SparkSession,
    store: str,
    registry: str,
    models: str,
    run_id: str,
    name: str = REQUEST_MODEL,
    days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Train and register a model for the scoring service, using point-in-time features to match serving.

    The store's last ``days`` days form the 'test' split. Writes ``model`` and ``metrics`` to the run's folder
    under ``models``. A retry with the same ``run_id`` does not register a duplicate version.
    Returns the usable rows with their ``split``, ``model_version`` and scores.
    """
    table = transaction_store(spark, store)
    split_col = when(in_last_days(table.mark(), days), "test").otherwise("train")
    usable_df = filter_usable_rows(
        point_in_time_features(table.read(), reused=True)
    ).withColumn("split", split_col)
    run_dir = f"{models}/{name}/{run_id}"
    entry = Registry(spark, registry).registered_by(name, run_id)
    if entry is None:
        model = save_model(
            spark, fit_unscaled(usable_df.filter("split = 'train'")), f"{run_dir}/model"
        )
        entry = Registry(spark, registry).register(name, model, run_id)
    scored_df = score(usable_df, entry.model).withColumn(
        "model_version", lit(entry.version).cast("long")
    )
    _write_metrics(scored_df, run_dir)
    return scored_df


def set_production(spark: SparkSession, registry: str, name: str, version: int) -> None:
    """Promote a version to production without evaluation, for an initial release or a rollback."""
    Registry(spark, registry).promote(name, version)

"""Queries for model training, registration and promotion."""

from datetime import date
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from txrisk.functions.vectors import get_vector_elements, is_complete_vector
from txrisk.operators import training
from txrisk.operators.features import (
    compute_batch_features,
    standardize,
    filter_usable_rows,
)
from txrisk.operators.metrics import confusion_counts, with_fraud_metrics
from txrisk.operators.sampling import in_last_days, split_stratified
from txrisk.operators.scoring import filter_labelled_vectors, score, score_versions
from txrisk.plans import experiments, selection
from txrisk.plans import training as jobs
from txrisk.plans.features import build_features, feature_table
from txrisk.plans.interchange import MLLIB_VECTOR, export_model
from txrisk.plans.loading import transaction_store
from txrisk.plans.site import Site
from txrisk.queries.folder import DataFolder
from txrisk.schemas import TRANSACTION_KEY, VECTOR_COL
from txrisk.session import run_concurrently, new_scratch_path
from txrisk.sources.mllib import load_mllib_model, model_from_mllib
from txrisk.sources.registry import (
    LATEST,
    PRODUCTION,
    VECTOR_MODEL,
    Registry,
    create_registry,
)
from txrisk.sources.saved_models import save_model

_SPLIT_SCORE_COLUMNS = (
    *TRANSACTION_KEY,
    "tx_fraud",
    "split",
    "probability",
    "prediction",
)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an unregularised model on all labelled rows, returning its weights and mean log loss."""
    examples_df = _build_training_examples(spark, data_dir)
    model = save_model(
        spark, training.fit_logistic(examples_df), new_scratch_path(spark, "model")
    )
    return training.describe_fit(examples_df, model).drop("objective")


def fit_logistic_l2(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Fit an L2-regularised model on all labelled rows and return its weights and objective value."""
    examples_df = _build_training_examples(spark, data_dir)
    return training.describe_fit(
        examples_df, training.fit_logistic(examples_df, c), c
    ).drop("log_loss")


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, run the training job and return each labelled row with its split and score."""
    deployment = Site(new_scratch_path(spark, "training"))
    build_features(
        spark,
        DataFolder(spark, data_dir).path("card_transactions"),
        deployment.features,
        deployment.rejects,
    )
    return jobs.train_model(spark, deployment.features, deployment.models).select(
        *_SPLIT_SCORE_COLUMNS
    )


def baseline_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the regularised baseline on an exact 70/30 split and return each labelled row with its split and score."""
    transactions_path = DataFolder(spark, data_dir).path("card_transactions")
    return experiments.baseline_experiment(
        spark, transactions_path, new_scratch_path(spark, "fraud-cases")
    ).select(*_SPLIT_SCORE_COLUMNS)


def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last three days using a model and lookup tables built only from earlier data."""
    transactions_path = DataFolder(spark, data_dir).path("card_transactions")
    scored_df = experiments.backtest(
        spark, transactions_path, new_scratch_path(spark, "backtest")
    )
    return scored_df.select(*TRANSACTION_KEY, "tx_fraud", "probability", "prediction")


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job on a copy of the registry and return each version's old and new stage."""
    data = DataFolder(spark, data_dir)
    registry_path = new_scratch_path(spark, "registry")
    create_registry(spark, registry_path, data.path("model_versions"))
    jobs.promote_model(spark, data.path("validation_set"), registry_path)
    join_keys = ["model_name", "model_version"]
    old_stages_df = data.read("model_versions").selectExpr(
        *join_keys, "model_stage AS old_stage"
    )
    return old_stages_df.join(
        Registry(spark, registry_path)
        .read()
        .selectExpr(*join_keys, "model_stage AS new_stage"),
        join_keys,
    )


def weekly_retrain(
    spark: SparkSession, data_dir: str, run_id: str = "weekly"
) -> DataFrame:
    """Run the weekly retraining pipeline and return each vector model version with its validation F1."""
    data = DataFolder(spark, data_dir)
    deployment = Site(new_scratch_path(spark, "retraining"))
    run_concurrently(
        spark,
        lambda: build_features(
            spark,
            data.path("card_transactions"),
            deployment.features,
            deployment.rejects,
        ),
        lambda: create_registry(
            spark, deployment.registry, data.path("model_versions")
        ),
    )
    promotion = jobs.retrain(
        spark,
        deployment.features,
        data.path("validation_set"),
        deployment.registry,
        deployment.models,
        run_id,
    )

    registry = Registry(spark, deployment.registry)
    scored_df = score_versions(
        filter_labelled_vectors(data.read("validation_set")),
        registry.models(VECTOR_MODEL),
        VECTOR_COL,
    )
    return (
        registry.read()
        .filter(col("model_name") == VECTOR_MODEL)
        .join(
            with_fraud_metrics(confusion_counts(scored_df, "model_version")),
            "model_version",
            "left",
        )
        .selectExpr(
            "model_version",
            f"model_version = {promotion.latest_version} AS is_new",
            "model_stage",
            "coefficients",
            "intercept",
            "coalesce(f1, 0D) AS validation_f1",
        )
    )


def holdout_train_promote(
    spark: SparkSession, data_dir: str, run_id: str = "holdout"
) -> DataFrame:
    """Run weekly retraining with a holdout set; return each labelled row's split, scores and the promotion result."""
    data, (deployment, last_day) = DataFolder(
        spark, data_dir
    ), _create_deployment_with_features(spark, data_dir)
    create_registry(spark, deployment.registry, data.path("model_versions"))
    paths = (
        deployment.features,
        deployment.validation,
        deployment.registry,
        deployment.models,
    )
    promotion = jobs.retrain_with_holdout(spark, *paths, run_id, last_day=last_day)

    models = Registry(spark, deployment.registry).models(VECTOR_MODEL)
    examples_df = split_stratified(
        feature_table(spark, deployment.features).read(), TRANSACTION_KEY
    )
    scored_df = score(
        examples_df.withColumn("held_out", in_last_days(last_day)),
        models[promotion.latest_version],
        VECTOR_COL,
    )
    return score(
        scored_df, models[promotion.production_version], VECTOR_COL, "production_"
    ).selectExpr(
        *TRANSACTION_KEY,
        "tx_fraud",
        "held_out",
        "if(held_out, 'validation', split) AS split",
        "probability",
        "prediction",
        "production_prediction",
        f"{promotion.latest_version}L AS model_version",
        f"{promotion.promoted} AS promoted",
    )


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three regularisation strengths on the last three weeks of transactions.

    Returns each fold's weights and PR AUC, with the selected strength flagged.
    """
    deployment, last_day = _create_deployment_with_features(spark, data_dir)
    return selection.tune_model(
        spark, deployment.features, deployment.models, last_day=last_day
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by drop-column importance and report the feature most correlated with each."""
    deployment, _ = _create_deployment_with_features(spark, data_dir)
    return selection.rank_features(
        spark, deployment.features, f"{deployment.root}/ranking"
    )


def export_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation set with the production and latest models, after export to MLlib and after re-import."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "exports")
    vectors_df = data.read("validation_set").filter(is_complete_vector(VECTOR_COL))
    vectors_df = vectors_df.withColumn(MLLIB_VECTOR, array_to_vector(col(VECTOR_COL)))

    def export_and_score(version: int) -> DataFrame:
        export_path = export_model(
            spark, data.path("model_versions"), output_dir, version=str(version)
        )
        mllib_model = load_mllib_model(spark, export_path)
        return mllib_model.transform(vectors_df).select(
            expr(f"{version}L AS model_version"),
            "sample_id",
            vector_to_array(col("rawPrediction"))[1].alias("margin"),
            vector_to_array(col("probability"))[1].alias("probability"),
            col("prediction").cast("int"),
            model_from_mllib(mllib_model)
            .margin(get_vector_elements(VECTOR_COL))
            .alias("imported_margin"),
        )

    registry = data.registry()
    versions = {
        registry.get(VECTOR_MODEL, selector).version
        for selector in (PRODUCTION, LATEST)
    }
    return reduce(DataFrame.unionAll, map(export_and_score, sorted(versions)))


def train_request_model(
    spark: SparkSession, data_dir: str, run_id: str = "service"
) -> DataFrame:
    """Train and register a model for the scoring service, returning each usable row with its split and score."""
    data = DataFolder(spark, data_dir)
    deployment = Site(new_scratch_path(spark, "request-model"))
    create_registry(spark, deployment.registry, data.path("model_versions"))
    scored_df = jobs.train_request_model(
        spark,
        data.path("card_transactions"),
        deployment.registry,
        deployment.models,
        run_id,
    )
    return scored_df.select(*_SPLIT_SCORE_COLUMNS, "model_version")


def _create_deployment_with_features(
    spark: SparkSession, data_dir: str
) -> tuple[Site, date | None]:
    """Return a new deployment with a populated feature table, and the latest transaction date."""
    transactions_path = DataFolder(spark, data_dir).path("card_transactions")
    deployment = Site(new_scratch_path(spark, "study"))
    build_features(spark, transactions_path, deployment.features, deployment.rejects)
    return deployment, transaction_store(spark, transactions_path).mark()


def _build_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    transactions_df = DataFolder(spark, data_dir).read("card_transactions")
    return standardize(
        filter_usable_rows(compute_batch_features(transactions_df, reused=True))
    )

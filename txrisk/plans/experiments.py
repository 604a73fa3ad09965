"""Offline experiments on the transaction store. None of them modifies the model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from txrisk.functions.draws import DEFAULT_SEED
from txrisk.functions.vectors import unpack_vector
from txrisk.operators.curves import FRAUD_METRICS, exact_curve, build_metric_report
from txrisk.operators.features import (
    EntityFeatures,
    add_features,
    compute_batch_features,
    select_feature_inputs,
    fit_scaler,
    standardize,
    filter_usable_rows,
)
from txrisk.operators.sampling import HOLDOUT_DAYS, in_last_days, split_stratified_exact
from txrisk.operators.scoring import score
from txrisk.operators.training import fit_logistic, fit_unscaled
from txrisk.plans.loading import transaction_store
from txrisk.schemas import FEATURES, TRANSACTION_KEY, VECTOR_COL
from txrisk.session import run_concurrently
from txrisk.sources.registry import LATEST, REQUEST_MODEL, Registry
from txrisk.sources.tables import replace_table


def hold_out_last_days(
    spark: SparkSession, store: str, validation: str, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Overwrite the validation table with the store's last ``days`` calendar days.

    Returns every transaction with its ``split``, 'validation' or 'rest'.
    """
    table = transaction_store(spark, store)
    history_df = table.read()
    is_holdout = in_last_days(table.mark(), days)
    replace_table(history_df.filter(is_holdout), validation)
    return history_df.withColumn(
        "split", when(is_holdout, "validation").otherwise("rest")
    )


def baseline_experiment(
    spark: SparkSession,
    store: str,
    fraud_cases: str,
    c: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a regularised model on exactly 70% of each class and write the test set's frauds with their predictions.

    Returns all labelled rows with their ``split`` and scores.
    """
    usable_df = filter_usable_rows(
        compute_batch_features(transaction_store(spark, store).read(), reused=True)
    )
    scaler, split_df = run_concurrently(
        spark,
        lambda: fit_scaler(usable_df),
        lambda: split_stratified_exact(usable_df, TRANSACTION_KEY, seed=seed),
    )
    scaled_df = standardize(split_df, scaler)
    scored_df = score(
        scaled_df, fit_logistic(scaled_df.filter("split = 'train'"), c), VECTOR_COL
    )
    test_frauds_df = scored_df.filter("split = 'test' AND tx_fraud = 1")
    replace_table(
        test_frauds_df.select(
            *TRANSACTION_KEY,
            *FEATURES,
            *unpack_vector(VECTOR_COL),
            "probability",
            "prediction"
        ),
        fraud_cases,
    )
    return scored_df


def backtest(
    spark: SparkSession, store: str, report: str, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Score the last ``days`` days as the service would have, using a model and lookups built only from earlier data.

    Writes the fraud-class metrics of the labelled holdout rows and returns the scored holdout. Rows whose
    customer or terminal is unseen in the training period can't be scored and are excluded.
    """
    table = transaction_store(spark, store)
    history_df = select_feature_inputs(table.read())
    is_holdout = in_last_days(table.mark(), days)
    usable_df = filter_usable_rows(
        add_features(
            history_df,
            EntityFeatures.measure(history_df.filter(~is_holdout)),
            reused=True,
        )
    )
    scored_df = score(
        usable_df.filter(is_holdout), fit_unscaled(usable_df.filter(~is_holdout))
    )
    curve = exact_curve(scored_df.withColumn("split", lit("holdout")), "split")
    replace_table(build_metric_report(curve, "split", FRAUD_METRICS), report)
    return scored_df


def evaluate_model(
    spark: SparkSession,
    store: str,
    registry: str,
    report: str,
    name: str = REQUEST_MODEL,
    version: str = LATEST,
    days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Write the training job's metrics for a registered request model: the last days are 'test', the rest 'train'."""
    table = transaction_store(spark, store)
    model_version, latest_date, features_df = run_concurrently(
        spark,
        lambda: Registry(spark, registry).get(name, version),
        table.mark,
        lambda: compute_batch_features(table.read(), reused=True),
    )
    split = when(in_last_days(latest_date, days), "test").otherwise("train")
    scored_df = score(filter_usable_rows(features_df), model_version.model).withColumn(
        "split", split
    )
    return replace_table(
        build_metric_report(exact_curve(scored_df, "split"), "split"), report
    )

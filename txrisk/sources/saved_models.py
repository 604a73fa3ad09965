"""Save and load models and scalers as small Parquet tables that include their feature names."""

from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession

from txrisk import schemas
from txrisk.models import LogisticModel, Scaler
from txrisk.schemas import FEATURES
from txrisk.sources.tables import read_table, replace_table, create_small_df


def model_from_row(row: Row) -> LogisticModel:
    """Build a model from a row of a saved model table or the registry."""
    return LogisticModel(
        tuple(row.feature_names), tuple(row.coefficients), row.intercept
    )


def save_model(spark: SparkSession, model: LogisticModel, path: str) -> LogisticModel:
    """Overwrite the model at ``path`` and return the reloaded copy, after verifying that it equals the original."""
    replace_table(create_small_df(spark, [asdict(model)], schemas.MODEL), path)
    reloaded = load_model(spark, path)
    if reloaded != model:
        raise OSError(
            f"The model read back from {path} differs from the one that was saved."
        )
    return reloaded


def load_model(spark: SparkSession, path: str) -> LogisticModel:
    """Load the model saved at ``path``."""
    rows = read_table(spark, path, schemas.MODEL).take(2)
    if len(rows) != 1 or None in rows[0]:
        raise ValueError(f"{path} does not hold exactly one model.")
    return model_from_row(rows[0])


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> DataFrame:
    """Overwrite the scaler at ``path`` and return its table, which has one row per feature."""
    feature_stats = zip(FEATURES, scaler.means, scaler.stddevs, strict=True)
    rows = (
        dict(
            feature_no=feature_no,
            feature_name=name,
            n_rows=scaler.n_rows,
            feature_mean=mean,
            feature_stddev=stddev,
        )
        for feature_no, (name, mean, stddev) in enumerate(feature_stats, start=1)
    )
    return replace_table(create_small_df(spark, rows, schemas.SCALER), path)


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Load the scaler at ``path``. Raise on mismatched feature names or order, or if it was fitted on zero rows."""
    rows = (
        read_table(spark, path, schemas.SCALER)
        .orderBy("feature_no")
        .take(len(FEATURES) + 1)
    )
    if tuple(row.feature_name for row in rows) != FEATURES:
        raise ValueError(f"{path} does not hold a scaler for {', '.join(FEATURES)}.")
    if not rows[0].n_rows:
        raise ValueError(f"The scaler at {path} was fitted to no rows.")
    return Scaler(
        rows[0].n_rows,
        tuple(row.feature_mean for row in rows),
        tuple(row.feature_stddev for row in rows),
    )

"""Batch and streaming scoring with logistic models.

``vector_col`` names the array column that a vector model reads. If omitted, the model reads the feature columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    inline,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import LongType

from txrisk.functions.statistics import prediction, probability
from txrisk.functions.vectors import get_vector_elements, is_complete_vector
from txrisk.models import LogisticModel
from txrisk.schemas import FEATURES, VECTOR_COL, schema_of
from txrisk.sources.tables import create_small_df

DAILY_ALERTS = 20


def filter_labelled_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows usable for model evaluation: those with a label and a complete vector."""
    return vectors.filter("tx_fraud IN (0, 1)").filter(is_complete_vector(VECTOR_COL))


def score(
    df: DataFrame, model: LogisticModel, vector_col: str | None = None, prefix: str = ""
) -> DataFrame:
    """Add ``margin``, ``probability`` and ``prediction``, all null for an incomplete vector.

    ``prefix`` is prepended to the three column names so that several models can be compared side by side.
    """
    log_odds = model.margin(_feature_columns(vector_col))
    scored = df.withColumn(
        f"{prefix}margin",
        when(is_complete_vector(vector_col), log_odds) if vector_col else log_odds,
    )
    margin = col(f"{prefix}margin")
    return scored.withColumns(
        {
            f"{prefix}probability": probability(margin),
            f"{prefix}prediction": prediction(margin),
        }
    )


def score_versions(
    df: DataFrame, models: Mapping[int, LogisticModel], vector_col: str | None = None
) -> DataFrame:
    """Score each complete row once per ``model_version`` in a single scan, adding ``margin`` and ``prediction``."""
    features = _feature_columns(vector_col)
    margins = (
        struct(
            expr(f"{version:d}L AS model_version"),
            model.margin(features).alias("margin"),
        )
        for version, model in models.items()
    )
    return df.select("*", inline(array(*margins))).withColumn(
        "prediction", prediction(col("margin"))
    )


def fill_missing_versions(
    results: DataFrame,
    models: Mapping[int, LogisticModel],
    count_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a row for each model version with no results, with ``count_cols`` set to 0 and the other columns null."""
    rows = ({"model_version": version} for version in models)
    versions = create_small_df(
        results.sparkSession, rows, schema_of(model_version=LongType())
    )
    return versions.join(results, "model_version", "left").fillna(0, list(count_cols))


def _feature_columns(vector_col: str | None) -> list[Column]:
    return (
        get_vector_elements(vector_col)
        if vector_col
        else [col(name) for name in FEATURES]
    )


def top_alerts(scored: DataFrame, per_day: int = DAILY_ALERTS) -> DataFrame:
    """Return each date's top rows by margin, with ``alert_rank`` and the precision at that rank (``precision_so_far``).

    Spark applies the rank limit in each task before the shuffle, so no task has to gather all of a date's rows.
    """
    rank_window = Window.partitionBy("tx_date").orderBy(
        desc("margin"), "transaction_id"
    )
    alerts = scored.withColumn("alert_rank", row_number().over(rank_window)).filter(
        col("alert_rank") <= per_day
    )
    return alerts.withColumn(
        "precision_so_far",
        expr("count_if(tx_fraud = 1)").over(rank_window) / col("alert_rank"),
    )

"""Statistical tests and confidence intervals for comparing models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from txrisk.functions.constants import constant_map
from txrisk.functions.draws import DEFAULT_SEED
from txrisk.functions.statistics import student_t_cdf
from txrisk.models import LogisticModel
from txrisk.operators.bootstrap import DEFAULT_REPLICATES, bootstrap_f1
from txrisk.operators.metrics import confusion_counts, with_fraud_metrics
from txrisk.operators.scoring import score_versions

SIGNIFICANCE_LEVEL = 0.05


def t_test(observations: DataFrame, value_col: str, baseline: int) -> DataFrame:
    """Run a one-sided, pooled-variance t-test of whether the baseline's mean ``value_col`` is below each version's.

    Returns ``model_version``, ``mean``, ``stddev``, ``t_value``, ``dof`` and ``p_value``, omitting versions
    with no degrees of freedom. With zero variance, ``t_value`` is null and ``p_value`` is 0, null or 1
    when the baseline mean is lower, equal or higher, respectively.
    """
    # Special-case constant values: floating-point summation error could otherwise look like a real difference.
    is_constant = F.min(value_col) == F.max(value_col)
    summary = struct(
        "model_version",
        count(value_col).alias("n"),
        when(is_constant, F.min(value_col)).otherwise(avg(value_col)).alias("mean"),
        when(is_constant, 0.0).otherwise(var_samp(value_col)).alias("variance"),
    )
    baseline_summary = F.max(when(col("model_version") == baseline, col("summary")))
    pooled_variance = expr("((base.n - 1) * base.variance + (n - 1) * variance) / dof")
    standard_error = sqrt(pooled_variance * expr("1 / base.n + 1 / n"))
    zero_variance_p_value = expr(
        "CASE WHEN base.mean < mean THEN 0D WHEN base.mean > mean THEN 1D END"
    )
    return (
        observations.groupBy("model_version")
        .agg(summary.alias("summary"))
        .agg(baseline_summary.alias("base"), collect_list("summary").alias("versions"))
        .selectExpr("base", "inline(versions)")
        .withColumns({"dof": expr("base.n + n - 2"), "stddev": sqrt("variance")})
        .filter("dof > 0 AND n > 0 AND base.n > 0")
        .withColumn("t_value", try_divide(expr("base.mean - mean"), standard_error))
        .withColumn(
            "p_value",
            coalesce(student_t_cdf(col("t_value"), col("dof")), zero_variance_p_value),
        )
        .select("model_version", "mean", "stddev", "t_value", "dof", "p_value")
    )


def compare_by_bootstrap(
    examples: DataFrame,
    models: Mapping[int, LogisticModel],
    baseline: int,
    replicates: int = DEFAULT_REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate each version for promotion with a t-test of its bootstrapped F1 against the baseline's.

    Replicates are treated as independent observations, so with thousands of them even a slight gain sets
    ``promote``. Use ``mean_f1`` or :func:`gain_interval` to assess the effect size.
    """
    models_by_name = {str(version): model for version, model in models.items()}
    observed_f1, resampled = bootstrap_f1(examples, models_by_name, replicates, seed)
    f1_by_version = constant_map(
        {version: observed_f1[str(version)] for version in models}, "bigint", "double"
    )
    observations = resampled.unpivot("replicate", None, "name", "f1").selectExpr(
        "bigint(name) AS model_version", "f1"
    )
    return t_test(observations, "f1", baseline).select(
        "model_version",
        f1_by_version[col("model_version")].alias("f1"),
        col("mean").alias("mean_f1"),
        col("stddev").alias("stddev_f1"),
        "t_value",
        "p_value",
        coalesce(col("p_value") < SIGNIFICANCE_LEVEL, lit(False)).alias("promote"),
    )


def compare_by_day(
    usable_df: DataFrame, models: Mapping[int, LogisticModel], baseline: int
) -> DataFrame:
    """Compare request models with the baseline using a t-test, treating each date's F1 as one observation."""
    daily_metrics = with_fraud_metrics(
        confusion_counts(score_versions(usable_df, models), "model_version", "tx_date")
    )
    return t_test(daily_metrics, "f1", baseline).selectExpr(
        "model_version", "mean AS mean_f1", "t_value", "dof", "p_value"
    )


def gain_interval(
    examples: DataFrame,
    production_model: LogisticModel,
    latest_model: LogisticModel,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row with both models' F1, the latest model's ``gain`` and its paired bootstrap percentile interval."""
    models = {"production_f1": production_model, "latest_f1": latest_model}
    observed_f1, resampled = bootstrap_f1(examples, models, seed=seed)
    gain = expr("latest_f1 - production_f1")
    return resampled.agg(
        *(lit(observed_f1[name]).alias(name) for name in models),
        lit(observed_f1["latest_f1"] - observed_f1["production_f1"]).alias("gain"),
        percentile(gain, (1 - confidence) / 2).alias("gain_low"),
        percentile(gain, (1 + confidence) / 2).alias("gain_high"),
    )

"""Feature drift detection between a model's training data and recent scoring data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
    signum,
    when,
)

from txrisk.schemas import FEATURES

DECILES = 10

# Pre-aggregate values into fixed-width buckets on the ln(1 + x) scale (about 0.05%), so no scan is needed to find edges.
STEPS_PER_UNIT = 2_048

# Lower bound on a bin's fraction of rows, which keeps the logarithm finite for empty bins.
MIN_BIN_FRACTION = 1e-4


def compute_feature_drift(history_df: DataFrame, recent_df: DataFrame) -> DataFrame:
    """Compute the population stability index (``psi``) per ``feature``, with both datasets' row counts and means.

    PSI compares the two distributions over the historical deciles. By convention, a value below 0.1 is stable and
    a value above 0.25 calls for retraining. It is null if either dataset is empty. Each dataset is scanned once.
    """
    combined = history_df.selectExpr(*FEATURES, "false AS is_recent").unionAll(
        recent_df.selectExpr(*FEATURES, "true")
    )
    histogram = (
        combined.select(
            "is_recent", posexplode(array(*FEATURES)).alias("position", "value")
        )
        .groupBy(
            "position",
            floor(signum("value") * log1p(F.abs("value")) * STEPS_PER_UNIT).alias(
                "step"
            ),
        )
        .agg(
            expr("count(value) FILTER (WHERE NOT is_recent) AS n_history"),
            expr("count(value) FILTER (WHERE is_recent) AS n_recent"),
            expr("sum(value) FILTER (WHERE NOT is_recent) AS history_sum"),
            expr("sum(value) FILTER (WHERE is_recent) AS recent_sum"),
        )
    )
    # Assign each bucket to the decile of its middle row, so a value that spans several deciles gets its own bin.
    twice_midrank = (
        "2 * sum(n_history) OVER (PARTITION BY position ORDER BY step) - n_history"
    )
    total = "nullif(sum(n_history) OVER (PARTITION BY position), 0)"
    deciles = histogram.withColumn(
        "decile",
        expr(f"least({DECILES} * ({twice_midrank}) DIV (2 * {total}), {DECILES - 1})"),
    )
    bins = deciles.groupBy("position", "decile").agg(
        *(F.sum(name).alias(name) for name in histogram.columns[2:])
    )

    def compute_bin_fraction(count_col: str) -> Column:
        total = F.sum(count_col).over(Window.partitionBy("position"))
        return when(total > 0, greatest(col(count_col) / total, lit(MIN_BIN_FRACTION)))

    history_fraction = compute_bin_fraction("n_history")
    recent_fraction = compute_bin_fraction("n_recent")
    return (
        bins.withColumn(
            "shift",
            (recent_fraction - history_fraction)
            * log(recent_fraction / history_fraction),
        )
        .groupBy(lit(list(FEATURES))[col("position")].alias("feature"))
        .agg(
            expr("sum(n_history) AS n_history"),
            expr("sum(n_recent) AS n_recent"),
            expr("try_divide(sum(history_sum), sum(n_history)) AS history_mean"),
            expr("try_divide(sum(recent_sum), sum(n_recent)) AS recent_mean"),
            expr("sum(shift) AS psi"),
        )
    )

"""Classification metrics derived from the confusion matrix at the decision threshold, and probability calibration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, floor, least, lit, try_divide

from txrisk.functions.statistics import f_beta, probability, divide_or_zero

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
WEIGHTED_METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")
CALIBRATION_BINS = 10


def confusion_counts(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` over each group's labelled rows, with fraud as the positive class."""
    grouped = scored.filter("tx_fraud IN (0, 1)").groupBy(*group_cols)
    return grouped.agg(
        expr("count_if(tx_fraud = 1 AND prediction = 1) AS tp"),
        expr("count_if(tx_fraud = 0 AND prediction = 1) AS fp"),
        expr("count_if(tx_fraud = 1 AND prediction = 0) AS fn"),
        expr("count_if(tx_fraud = 0 AND prediction = 0) AS tn"),
    )


def with_fraud_metrics(confusion: DataFrame) -> DataFrame:
    """Add ``alert_precision``, ``fraud_recall`` and ``f1`` for the fraud class, each 0 where undefined."""
    tp, fp, fn, _ = map(col, CONFUSION_COLUMNS)
    return confusion.withColumns(
        {
            "alert_precision": divide_or_zero(tp, tp + fp),
            "fraud_recall": divide_or_zero(tp, tp + fn),
            "f1": f_beta(1, tp, fp, fn),
        }
    )


def with_weighted_metrics(confusion: DataFrame) -> DataFrame:
    """Add accuracy and support-weighted precision, recall and F1, all null when the total count is zero."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    positives, negatives = tp + fn, tn + fp
    weighted_sums = {
        "accuracy": tp + tn,
        "weighted_precision": positives * divide_or_zero(tp, tp + fp)
        + negatives * divide_or_zero(tn, tn + fn),
        "weighted_recall": tp + tn,
        "weighted_f1": positives * f_beta(1, tp, fp, fn)
        + negatives * f_beta(1, tn, fn, fp),
    }
    return confusion.withColumns(
        {
            name: try_divide(total, positives + negatives)
            for name, total in weighted_sums.items()
        }
    )


def class_metrics(confusion: DataFrame) -> DataFrame:
    """Return two rows per input row: counts, precision, recall and F-scores with each ``class_label`` as positive."""
    tp, fp, fn, _ = map(col, CONFUSION_COLUMNS)
    per_class = confusion.selectExpr(
        "* EXCEPT (tp, fp, fn, tn)",
        "stack(2, 0, tn, fn, fp, tp, 1, tp, fp, fn, tn) AS (class_label, tp, fp, fn, tn)",
    )
    return per_class.withColumns(
        {
            "class_precision": divide_or_zero(tp, tp + fp),
            "class_recall": divide_or_zero(tp, tp + fn),
            "f_half": f_beta(0.5, tp, fp, fn),
            "f1": f_beta(1, tp, fp, fn),
            "f2": f_beta(2, tp, fp, fn),
        }
    )


def recall_by_scenario(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute fraud counts, recall and the total undetected amount per group and fraud scenario."""
    grouped = scored.filter("tx_fraud = 1 AND tx_fraud_scenario IS NOT NULL").groupBy(
        *group_cols, "tx_fraud_scenario"
    )
    return grouped.agg(
        expr("count(*) AS n_frauds"),
        expr("count_if(prediction = 1) AS n_caught"),
        expr("count_if(prediction = 1) / count(*) AS fraud_recall"),
        expr("sum(if(prediction = 1, 0D, tx_amount)) AS missed_amount"),
    )


def calibration(
    scored: DataFrame, *group_cols: str, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute predicted and observed fraud rates per group and equal-width probability bin (``band``, zero-based)."""
    predicted = probability(col("margin"))
    bin_index = least(floor(predicted * num_bins), lit(num_bins - 1)).cast("int")
    grouped = scored.filter("tx_fraud IN (0, 1)").groupBy(
        *group_cols, bin_index.alias("band")
    )
    return grouped.agg(
        count("*").alias("n_rows"),
        avg(predicted).alias("predicted_share"),
        avg("tx_fraud").alias("fraud_share"),
    )

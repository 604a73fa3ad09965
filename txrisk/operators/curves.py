"""Metrics over all thresholds: ROC and precision-recall curves and their AUCs.

Rows are ranked by margin, because probabilities saturate and would tie. ``by`` names the grouping column
that identifies each curve, such as the model version or the split; it must not be null.

A curve is a cumulative sum over all its rows, which a plain window would compute in a single task. To distribute
the work, margins are binned. Cumulative sums of the bin counts give the approximate curve, and the exact
curve refines the bins in parallel.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    floor,
    inline,
    lit,
    min_by,
    percentile_approx,
    rand,
    struct,
    try_divide,
    zeroifnull,
)

from txrisk.functions.constants import constant_array
from txrisk.functions.statistics import f_beta, divide_or_zero
from txrisk.operators.lookups import (
    DEFAULT_BROADCAST_ROWS,
    Lookup,
    join_lookups,
    sample_traffic,
)
from txrisk.operators.metrics import (
    WEIGHTED_METRICS,
    with_fraud_metrics,
    with_weighted_metrics,
)
from txrisk.session import shuffle_partitions, estimate_num_partitions

BETAS = (0.5, 1.0, 2.0)
TRAINING_METRICS = ("roc_auc", "pr_auc", *WEIGHTED_METRICS)
FRAUD_METRICS = ("alert_precision", "fraud_recall", "f1", "roc_auc", "pr_auc")
APPROXIMATE_THRESHOLDS = 1_000

# The exact curve's cut points are estimated from a sample whose size depends on the cluster, not on the data.
_CUTS_PER_TASK = 16
_SAMPLES_PER_CUT = 8
_MAX_SAMPLES = 1_000_000

# Cap the cut points across all curves so that the bin table stays small enough to broadcast.
_MAX_TOTAL_CUTS = DEFAULT_BROADCAST_ROWS // 2

_POINT_COLUMNS = ("margin", "frauds", "genuine", "tp", "fp", "n_frauds", "n_genuine")


def exact_curve(scored: DataFrame, by: str) -> DataFrame:
    """Compute one curve point per distinct ``margin``, using three scans of ``scored`` and one shuffle of its margins.

    ``frauds`` and ``genuine`` count the rows at that margin, ``tp`` and ``fp`` count the rows at or above it,
    and ``n_frauds`` and ``n_genuine`` are the curve totals. A very frequent margin becomes a cut point
    and gets its own bin, whose rows only need to be counted.
    """
    examples = _select_labelled_examples(scored, by)
    num_partitions = estimate_num_partitions(scored)
    binned = _with_bins(examples, _compute_quantile_cuts(examples, by, num_partitions))
    bin_lookup = Lookup.of(
        _aggregate_bins(binned, by), by, "bin", at_most=DEFAULT_BROADCAST_ROWS
    )
    bin_window = (
        Window.partitionBy("bin", by)
        .orderBy(desc("margin"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    in_bin_counts = (
        join_lookups(binned, bin_lookup)
        # Every row matches a bin, but a null-rejecting predicate would make Spark compute each row's bin twice.
        .filter("coalesce(lowest < highest, true)")
        .select(binned.columns)
        .repartition(num_partitions, "bin", by)
        .groupBy("bin", by, "margin")
        .agg(
            expr("count_if(tx_fraud = 1) AS frauds"),
            expr("count_if(tx_fraud = 0) AS genuine"),
        )
        .withColumns(
            {
                "tp": F.sum("frauds").over(bin_window),
                "fp": F.sum("genuine").over(bin_window),
            }
        )
    )
    points = join_lookups(in_bin_counts, bin_lookup).withColumns(
        {"tp": expr("tp + tp_above"), "fp": expr("fp + fp_above")}
    )
    return points.select(by, *_POINT_COLUMNS).unionAll(
        _bins_to_points(bin_lookup.table.filter("lowest = highest"), by)
    )


def binned_curve(
    scored: DataFrame, by: str, thresholds: int = APPROXIMATE_THRESHOLDS
) -> DataFrame:
    """Approximate :func:`exact_curve` at a fixed number of thresholds, using two scans and no shuffle of input rows.

    Both AUCs increase only at fraud rows, so the cut points are quantiles of each curve's fraud margins.
    Each cut point and each interval between them yields a curve point, which keeps large ties and rare frauds exact.
    """
    examples = _select_labelled_examples(scored, by)
    num_quantiles = thresholds // 2
    probabilities = constant_array(
        (i / num_quantiles for i in range(num_quantiles + 1)), "double"
    )
    # A curve's quantile sketches are merged in one task, so their number must not grow with the number of files.
    frauds = examples.filter("tx_fraud = 1").coalesce(
        shuffle_partitions(scored.sparkSession)
    )
    quantiles = frauds.groupBy(by).agg(
        percentile_approx("margin", probabilities, 4 * num_quantiles)
    )
    cuts = [cut for _, margins in quantiles.collect() for cut in margins]
    return _bins_to_points(_aggregate_bins(_with_bins(examples, cuts), by), by)


def _select_labelled_examples(scored: DataFrame, by: str) -> DataFrame:
    # Adding 0 normalizes -0.0 to 0.0; otherwise they would fall into different bins.
    return scored.filter("tx_fraud IN (0, 1)").selectExpr(
        by, "tx_fraud", "margin + 0D AS margin"
    )


def _compute_quantile_cuts(
    examples: DataFrame, by: str, num_partitions: int
) -> list[float]:
    """Estimate cut points that split the rows about evenly by margin. They affect load balancing, never results."""
    num_slots = min(_SAMPLES_PER_CUT * _CUTS_PER_TASK * num_partitions, _MAX_SAMPLES)
    # Keep one random row per slot. Spark adds the partition index to the seed, so use one far from the sampling seed.
    candidates = sample_traffic(examples).withColumn(
        "draw", rand(seed=2**32) * num_slots
    )
    sample = (
        candidates.groupBy(floor("draw"))
        .agg(min_by(by, "draw"), min_by("margin", "draw"))
        .collect()
    )
    num_curves = len({curve_id for _, curve_id, _ in sample})
    stride = max(
        _SAMPLES_PER_CUT, math.ceil(num_curves * len(sample) / _MAX_TOTAL_CUTS)
    )
    return sorted(margin for _, _, margin in sample)[::stride]


def _with_bins(examples: DataFrame, cuts: Iterable[float]) -> DataFrame:
    """Add a ``bin`` index ordered by margin, with one bin per cut point and one per interval between cut points."""
    edges = {
        edge
        for cut in (0.0, *cuts)
        if math.isfinite(cut)
        for edge in (cut, math.nextafter(cut, math.inf))
    }
    splits = sorted({-math.inf, *edges, math.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol="margin", outputCol="bin", handleInvalid="keep"
    )
    return bucketizer.transform(examples).withColumn("bin", expr("int(bin)"))


def _aggregate_bins(binned: DataFrame, by: str) -> DataFrame:
    """Compute the margin range per curve and bin, with class counts for the bin, all higher bins and the whole curve."""
    curve_window = Window.partitionBy(by)
    higher_bins_window = curve_window.orderBy(desc("bin")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bin_stats = binned.groupBy(by, "bin").agg(
        expr("min(margin) AS lowest"),
        expr("max(margin) AS highest"),
        expr("count_if(tx_fraud = 1) AS bin_frauds"),
        expr("count_if(tx_fraud = 0) AS bin_genuine"),
    )
    return bin_stats.withColumns(
        {
            "tp_above": zeroifnull(F.sum("bin_frauds").over(higher_bins_window)),
            "fp_above": zeroifnull(F.sum("bin_genuine").over(higher_bins_window)),
            "n_frauds": F.sum("bin_frauds").over(curve_window),
            "n_genuine": F.sum("bin_genuine").over(curve_window),
        }
    )


def _bins_to_points(bin_stats: DataFrame, by: str) -> DataFrame:
    """Convert each bin to a curve point at its minimum margin."""
    count_exprs = (
        "bin_frauds",
        "bin_genuine",
        "tp_above + bin_frauds",
        "fp_above + bin_genuine",
        "n_frauds",
        "n_genuine",
    )
    return bin_stats.selectExpr(by, "lowest", *count_exprs).toDF(by, *_POINT_COLUMNS)


def compute_curve_aucs(curve: DataFrame, by: str) -> DataFrame:
    """Compute each curve's class counts, and its ``roc_auc`` and ``pr_auc`` using the trapezoidal rule.

    The precision-recall curve starts at recall 0 with its first point's precision. ``pr_auc`` is null
    if there are no frauds; ``roc_auc`` is null unless both classes are present.
    """
    return curve.groupBy(by).agg(*_auc_aggregates())


def _auc_aggregates() -> list[Column]:
    """Build the AUC aggregates. No sort is needed because the previous point can be derived from each point's counts."""
    n_frauds = F.sum("frauds")
    n_genuine = F.sum("genuine")
    genuine_ranked_below = expr("n_genuine - fp + genuine / 2")
    precision = expr("tp / (tp + fp)")
    previous_precision = coalesce(
        expr("try_divide(tp - frauds, tp + fp - frauds - genuine)"), precision
    )
    return [
        n_frauds.alias("n_frauds"),
        n_genuine.alias("n_genuine"),
        try_divide(
            F.sum(col("frauds") * genuine_ranked_below),
            n_frauds.cast("double") * n_genuine,
        ).alias("roc_auc"),
        try_divide(
            F.sum(col("frauds") * (precision + previous_precision) / 2), n_frauds
        ).alias("pr_auc"),
    ]


def with_rates(curve: DataFrame) -> DataFrame:
    """Add ``n_alerts``, precision, recall and false positive rate to each point. Undefined rates are 0."""
    tp, fp = col("tp"), col("fp")
    return curve.withColumns(
        {
            "n_alerts": tp + fp,
            "alert_precision": divide_or_zero(tp, tp + fp),
            "fraud_recall": divide_or_zero(tp, col("n_frauds")),
            "false_positive_rate": divide_or_zero(fp, col("n_genuine")),
        }
    )


def find_best_thresholds(
    curve: DataFrame, by: str, betas: Sequence[float] = BETAS
) -> DataFrame:
    """Find the ``threshold`` that maximizes ``f_beta`` per exact curve and ``beta``, breaking ties by highest threshold."""
    # Adding only false positives never improves F-beta, so consider just the top point and points with frauds.
    candidates = curve.filter("frauds > 0 OR tp + fp = genuine")
    counts = col("tp"), col("fp"), expr("n_frauds - tp")
    scores = (
        struct(lit(float(beta)).alias("beta"), f_beta(beta, *counts).alias("f_beta"))
        for beta in betas
    )
    return (
        candidates.select("*", inline(array(*scores)))
        .groupBy(by, "beta")
        .agg(
            expr(
                "max(struct(f_beta, margin AS threshold, tp + fp AS n_alerts, tp)) AS best"
            )
        )
        .select(by, "beta", "best.threshold", "best.n_alerts", "best.tp", "best.f_beta")
    )


def build_metric_report(
    curve: DataFrame, by: str, metrics: Sequence[str] = TRAINING_METRICS
) -> DataFrame:
    """Return each curve's metrics in long format, as ``metric`` and ``metric_value`` columns.

    Both AUCs are null for a curve that lacks a class. The other metrics are exact even on a binned curve,
    because a margin of 0 is always a cut point.
    """
    confusion_exprs = (
        "sum(if(margin > 0, frauds, 0)) AS tp",
        "sum(if(margin > 0, genuine, 0)) AS fp",
        "sum(if(margin > 0, 0, frauds)) AS fn",
        "sum(if(margin > 0, 0, genuine)) AS tn",
    )
    summary = (
        curve.groupBy(by)
        .agg(*_auc_aggregates(), *map(expr, confusion_exprs))
        .withColumn("pr_auc", expr("CASE WHEN n_genuine > 0 THEN pr_auc END"))
    )
    return with_fraud_metrics(with_weighted_metrics(summary)).unpivot(
        by, list(metrics), "metric", "metric_value"
    )

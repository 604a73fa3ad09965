import math

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.execution import get_max_partition_fraction
from tests.tables import frame
from txrisk.operators.curves import (
    find_best_thresholds,
    binned_curve,
    compute_curve_aucs,
    exact_curve,
    build_metric_report,
)

SCORED_SCHEMA = "curve string, margin double, tx_fraud int"


@pytest.fixture(scope="module")
def crowded(spark):
    """Return 30,000 scored rows with skewed margins: a third are identical and a third are within 1e-6 of each other."""
    rng = np.random.default_rng(5)
    margins = np.concatenate(
        [np.full(10_000, -1.0), 2 + rng.random(10_000) * 1e-6, rng.normal(0, 3, 10_000)]
    )
    labels = rng.random(30_000) < 1 / (1 + np.exp(2 - margins))
    return frame(
        spark,
        [
            ("a", margin, int(label))
            for margin, label in zip(margins, labels, strict=True)
        ],
        SCORED_SCHEMA,
    )


@pytest.mark.parametrize("curve", [exact_curve, binned_curve])
def test_metric_report_matches_hand_computed_values(spark, curve):
    margins = (0.4, 0.3, 0.3, 0.1, 0.05, -0.1, -0.2, -0.3, -0.4, -0.4, 9.0)
    labels = (1, 0, 1, 1, 0, 0, 1, 0, 0, 0, None)
    scored_df = frame(
        spark, [("a", *row) for row in zip(margins, labels, strict=True)], SCORED_SCHEMA
    )
    assert dict(
        build_metric_report(curve(scored_df, "curve"), "curve").drop("curve").collect()
    ) == pytest.approx(
        dict(
            roc_auc=0.8125,
            pr_auc=0.769345,
            accuracy=0.7,
            weighted_precision=0.72,
            weighted_recall=0.7,
            weighted_f1=0.70303,
        ),
        abs=1e-6,
    )


def test_metric_report_matches_mllib_evaluators(crowded):
    predictions_df = crowded.selectExpr(
        "margin AS rawPrediction",
        "double(margin > 0) AS prediction",
        "tx_fraud AS label",
    )
    evaluators = {
        "roc_auc": BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0),
        "pr_auc": BinaryClassificationEvaluator(metricName="areaUnderPR", numBins=0),
        "accuracy": MulticlassClassificationEvaluator(metricName="accuracy"),
        "weighted_precision": MulticlassClassificationEvaluator(
            metricName="weightedPrecision"
        ),
        "weighted_recall": MulticlassClassificationEvaluator(
            metricName="weightedRecall"
        ),
        "weighted_f1": MulticlassClassificationEvaluator(metricName="f1"),
    }
    expected = {
        name: evaluator.evaluate(predictions_df)
        for name, evaluator in evaluators.items()
    }
    report_df = build_metric_report(exact_curve(crowded, "curve"), "curve")
    assert dict(report_df.drop("curve").collect()) == pytest.approx(expected, abs=1e-12)


def test_single_curve_is_distributed_across_partitions(many_tasks, crowded):
    assert get_max_partition_fraction(exact_curve(crowded, "curve")) < 1 / 4


def test_binned_aucs_approximate_exact_aucs(crowded):
    binned_df = binned_curve(crowded, "curve")
    assert binned_df.count() < 1_010
    exact_aucs_df = compute_curve_aucs(exact_curve(crowded, "curve"), "curve")
    assert_same_rows(
        compute_curve_aucs(binned_df, "curve").collect(),
        exact_aucs_df.collect(),
        tolerance=2e-3,
    )


def test_binned_curve_reports_exact_accuracy(crowded):
    (accuracy,) = crowded.selectExpr("avg(int(int(margin > 0) = tx_fraud))").first()
    report_df = build_metric_report(
        binned_curve(crowded, "curve"), "curve", ["accuracy"]
    )
    assert collect_sorted_rows(report_df) == [("a", "accuracy", accuracy)]


@pytest.mark.parametrize("curve", [exact_curve, binned_curve])
def test_degenerate_curves(spark, curve):
    rows = [("constant", 1.0, label) for label in (1, 0, 0, 0)]
    rows += [
        ("signed zeros", 0.0, 1),
        ("signed zeros", -0.0, 0),
        ("infinite", math.inf, 1),
        ("infinite", -math.inf, 0),
    ]
    rows += [("only frauds", 1.0, 1), ("only frauds", 2.0, 1), ("only genuine", 1.0, 0)]
    assert collect_sorted_rows(
        compute_curve_aucs(curve(frame(spark, rows, SCORED_SCHEMA), "curve"), "curve")
    ) == [
        ("constant", 1, 3, 0.5, 0.25),
        ("infinite", 1, 1, 1.0, 1.0),
        ("only frauds", 2, 0, None, 1.0),
        ("only genuine", 0, 1, None, None),
        ("signed zeros", 1, 1, 0.5, 0.5),
    ]


def test_ties_resolve_to_highest_threshold(spark):
    rows = [("tie", 4.0, 1), ("tie", 3.0, 0), ("tie", 2.0, 0), ("tie", 1.0, 1)]
    rows += [("hopeless", 1.0, 0), ("hopeless", 2.0, 0)]
    assert collect_sorted_rows(
        find_best_thresholds(
            exact_curve(frame(spark, rows, SCORED_SCHEMA), "curve"), "curve", betas=[1]
        )
    ) == [
        ("hopeless", 1.0, 2.0, 1, 0, 0.0),
        ("tie", 1.0, 4.0, 1, 1, 2 / 3),
    ]

"""Tests for calibration and drift metrics against hand-computed values."""

import math

import pytest

from tests.compare import assert_same_rows
from tests.tables import frame
from txrisk.operators.drift import compute_feature_drift
from txrisk.operators.metrics import calibration
from txrisk.schemas import FEATURES


def test_calibration(spark):
    cases = [(0.02, 0), (0.04, 0), (0.09, 1), (0.55, 1), (0.55, None), (0.95, 0)]
    rows = [
        (math.log(probability / (1 - probability)), label)
        for probability, label in cases
    ]
    bins_df = calibration(
        frame(spark, [*rows, (800.0, 1)], "margin double, tx_fraud int")
    )
    assert_same_rows(
        bins_df.collect(), [(0, 3, 0.05, 1 / 3), (5, 1, 0.55, 1.0), (9, 2, 0.975, 0.5)]
    )


def psi(spark, baseline: list[float], recent: list[float]) -> float:
    schema = ", ".join(f"{name} double" for name in FEATURES)
    sample_dfs = (
        frame(spark, [(float(value),) * 7 for value in sample], schema)
        for sample in (baseline, recent)
    )
    return compute_feature_drift(*sample_dfs).first().psi


def test_drift_compares_proportions_in_baseline_deciles(spark):
    baseline = [54 + step / 2 for step in range(20)]
    assert psi(spark, baseline, baseline * 2) == 0
    # Adding 20 rows above the baseline range puts 55% of rows in the top decile and 5% in each of the others.
    assert psi(spark, baseline, baseline + [68] * 20) == pytest.approx(
        9 * 0.05 * math.log(2) + 0.45 * math.log(5.5)
    )
    assert psi(spark, baseline, []) is None


@pytest.mark.parametrize("moved_to", [40, 68])
def test_drift_detects_shift_in_constant_feature(spark, moved_to):
    assert psi(spark, [54] * 10, [moved_to] * 10) == pytest.approx(
        2 * 0.9999 * math.log(10_000)
    )

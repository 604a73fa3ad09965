import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.tables import frame
from txrisk.models import LogisticModel
from txrisk.operators.bootstrap import bootstrap_f1
from txrisk.operators.comparison import compare_by_bootstrap, gain_interval, t_test
from txrisk.schemas import VALIDATION_SET

RNG = np.random.default_rng(2)
AMOUNTS = RNG.normal(size=400)
LABELS = (AMOUNTS + RNG.normal(0, 0.6, size=400) > 1).astype(int)


def make_threshold_model(threshold: float) -> LogisticModel:
    return LogisticModel(("f_tx_amount",), (1.0,), -threshold)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(i, [amount] * 7, int(LABELS[i])) for i, amount in enumerate(AMOUNTS)]
    return frame(spark, rows, VALIDATION_SET)


def test_t_test_matches_hand_computed_values(spark):
    samples = {
        1: [1, 2, 3, 4, 5],
        2: [3, 4, 5, 6, 7],
        3: [-1, 0, 1, 2, 3, None],
        4: [4, 6],
        5: [None],
    }
    samples_df = frame(
        spark,
        [(version, x) for version, sample in samples.items() for x in sample],
        "model_version long, x double",
    )
    unequal_sizes_t_value = -2 / (2.4 * 0.7) ** 0.5
    assert_same_rows(
        t_test(samples_df, "x", baseline=1)
        .select("model_version", "t_value", "dof", "p_value")
        .collect(),
        [
            (1, 0.0, 8, 0.5),
            (2, -2.0, 8, 0.040258),
            (3, 2.0, 8, 0.959742),
            (
                4,
                unequal_sizes_t_value,
                5,
                brute_force.student_t_cdf(unequal_sizes_t_value, 5),
            ),
        ],
        tolerance=1e-6,
    )


def test_zero_variance_gives_p_value_of_zero_one_or_null(spark):
    samples_df = frame(
        spark, [(1, 0.1), (2, 0.7), (3, 0.0)] * 30, "model_version long, x double"
    )
    result_df = t_test(samples_df, "x", baseline=1).select(
        "model_version", "t_value", "p_value"
    )
    assert collect_sorted_rows(result_df) == [
        (1, None, None),
        (2, None, 0.0),
        (3, None, 1.0),
    ]


def test_replicate_distribution_matches_row_level_resampling(examples):
    thresholds = np.linspace(0.2, 1.5, 13)
    observed_f1, replicates_df = bootstrap_f1(
        examples,
        {
            f"m{i}": make_threshold_model(threshold)
            for i, threshold in enumerate(thresholds)
        },
    )
    actual = replicates_df.toPandas().set_index("replicate").to_numpy()
    expected = brute_force.compute_bootstrap_f1(
        LABELS, (AMOUNTS > threshold for threshold in thresholds)
    )

    assert list(observed_f1.values()) == pytest.approx(
        [
            brute_force.compute_f1(LABELS, AMOUNTS > threshold)
            for threshold in thresholds
        ]
    )
    assert np.all(
        np.abs(actual.mean(axis=0) - expected.mean(axis=0)) < expected.std(axis=0) / 10
    )
    np.testing.assert_allclose(actual.std(axis=0), expected.std(axis=0), rtol=0.08)
    np.testing.assert_allclose(
        (actual - actual[:, :1]).std(axis=0),
        (expected - expected[:, :1]).std(axis=0),
        rtol=0.08,
    )


def test_replicates_depend_on_seed_but_not_partitioning(examples):
    def collect_replicates(df, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            bootstrap_f1(df, {"f1": make_threshold_model(1)}, replicates=50, seed=seed)[
                1
            ]
        )

    assert (
        collect_replicates(examples, 1)
        == collect_replicates(examples.repartition(7), 1)
        != collect_replicates(examples, 2)
    )


def test_only_a_better_model_is_promoted(examples):
    models = {
        1: make_threshold_model(0),
        2: make_threshold_model(0),
        3: make_threshold_model(1),
        4: make_threshold_model(99),
    }
    decisions_df = compare_by_bootstrap(examples, models, baseline=1).select(
        "model_version", "promote"
    )
    assert collect_sorted_rows(decisions_df) == [
        (1, False),
        (2, False),
        (3, True),
        (4, False),
    ]


def test_equal_predictions_have_no_gain(examples):
    interval_df = gain_interval(
        examples, make_threshold_model(1), LogisticModel(("f_tx_amount",), (2.0,), -2.0)
    )
    assert collect_sorted_rows(interval_df.select("gain", "gain_low", "gain_high")) == [
        (0.0, 0.0, 0.0)
    ]


def test_identical_models_get_identical_results_across_many_versions(examples):
    models = {version: make_threshold_model(version % 12 / 8) for version in range(25)}
    results = {
        row.model_version: row[1:]
        for row in compare_by_bootstrap(examples, models, baseline=0).collect()
    }
    assert (
        all(results[version] == results[version + 12] for version in range(13))
        and len(set(results.values())) == 12
    )

"""Tests that the tables written by experiment and model selection jobs are consistent with their results."""

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.plans.test_training import make_examples
from tests.tables import march_date, write_parquet_file
from txrisk import schemas
from txrisk.operators.training import SingleClassError
from txrisk.plans import experiments, selection
from txrisk.sources.saved_models import load_model


@pytest.fixture
def store(awkward_dir) -> str:
    return f"{awkward_dir}/card_transactions.parquet"


def test_validation_table_contains_last_three_days(spark, store, tmp_path):
    experiments.hold_out_last_days(spark, store, str(tmp_path / "validation"))
    expected = [
        row
        for row in collect_sorted_rows(spark.read.parquet(store))
        if row[0] > march_date(-3)
    ]
    validation_df = spark.read.parquet(str(tmp_path / "validation"))
    assert (
        collect_sorted_rows(validation_df.select(*schemas.TRANSACTIONS.names))
        == expected
        != []
    )


def test_baseline_writes_fraud_cases_from_test_split(spark, store, tmp_path):
    scored_df = experiments.baseline_experiment(spark, store, str(tmp_path / "cases"))
    columns = (*schemas.TRANSACTION_KEY, *schemas.FEATURES, "probability", "prediction")
    fraud_cases = spark.read.parquet(str(tmp_path / "cases")).select(*columns).collect()
    assert fraud_cases
    assert_same_rows(
        fraud_cases,
        scored_df.where("split = 'test' AND tx_fraud = 1").select(*columns).collect(),
    )


def test_backtest_reports_metrics_for_labeled_rows(spark, store, tmp_path):
    scored_pdf = (
        experiments.backtest(spark, store, str(tmp_path / "report"))
        .toPandas()
        .dropna(subset="tx_fraud")
    )
    labels = scored_pdf.tx_fraud.to_numpy(int)
    predictions = scored_pdf.prediction.to_numpy()
    roc_auc, pr_auc = brute_force.compute_aucs(labels, scored_pdf.margin.to_numpy())
    expected = dict(
        alert_precision=labels @ predictions / max(predictions.sum(), 1),
        fraud_recall=labels @ predictions / labels.sum(),
        f1=brute_force.compute_f1(labels, predictions),
        roc_auc=roc_auc,
        pr_auc=pr_auc,
    )
    assert dict(
        spark.read.parquet(str(tmp_path / "report")).drop("split").collect()
    ) == pytest.approx(expected)


def test_tuning_refits_on_all_rows_with_weakest_penalty_when_auc_is_undefined(
    spark, tmp_path
):
    rows = make_examples(1) + [
        row | {"tx_date": march_date(15), "tx_fraud": 0}
        for row in make_examples(2)[:50]
    ]
    features_path = write_parquet_file(
        tmp_path / "features.parquet", rows, schemas.FEATURE_TABLE
    )
    selection.tune_model(
        spark, features_path, str(tmp_path / "out"), candidates=[0.5, 0.01], folds=2
    )

    comparison_df = spark.read.parquet(f"{tmp_path}/out/comparison").drop(
        "coefficients", "intercept"
    )
    expected = [
        (c, fold, 400, 50 * (fold - 1), None, c == 0.5)
        for c in (0.01, 0.5)
        for fold in (1, 2)
    ]
    assert collect_sorted_rows(comparison_df) == expected
    model = load_model(spark, f"{tmp_path}/out/model")
    vectors, labels = (
        np.array([row[name] for row in rows])
        for name in (schemas.VECTOR_COL, "tx_fraud")
    )
    expected_weights = brute_force.fit_logistic_weights(vectors, labels, penalty=2)
    np.testing.assert_allclose(
        [model.intercept, *model.coefficients], expected_weights, atol=1e-5
    )
    with pytest.raises(SingleClassError):
        selection.tune_model(spark, features_path, str(tmp_path / "out"), folds=3)


def test_collinear_features_have_zero_importance_and_constant_feature_is_uncorrelated(
    spark, tmp_path
):
    rows = [
        row
        | {
            schemas.VECTOR_COL: [
                *row[schemas.VECTOR_COL][:5],
                -row[schemas.VECTOR_COL][0],
                0.0,
            ]
        }
        for row in make_examples(1)
    ]
    features_path = write_parquet_file(
        tmp_path / "features.parquet", rows, schemas.FEATURE_TABLE
    )
    selection.rank_features(spark, features_path, f"{tmp_path}/ranking")
    original, *_, negated, constant = sorted(
        spark.read.parquet(f"{tmp_path}/ranking").collect()
    )
    assert [row.importance for row in (original, negated, constant)] == pytest.approx(
        [0, 0, 0], abs=1e-7
    )
    assert (
        original.closest_feature,
        negated.closest_feature,
        original.closest_correlation,
    ) == (6, 1, pytest.approx(-1))
    assert (
        constant.closest_feature,
        constant.closest_correlation,
        constant.label_correlation,
    ) == (1, 0, 0)

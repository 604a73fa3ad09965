import numpy as np
import pytest
from pyspark.ml.feature import StandardScaler, VectorAssembler

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.tables import frame, make_transaction
from txrisk.models import Scaler
from txrisk.operators.drift import compute_feature_drift
from txrisk.operators.features import (
    compute_batch_features,
    fit_scaler,
    standardize,
    filter_usable_rows,
)
from txrisk.operators.point_in_time import point_in_time_features
from txrisk.schemas import FEATURES, TRANSACTIONS

FEATURES_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


@pytest.fixture(scope="module")
def history(spark):
    payments = [
        (1, 1, 10, 10.0),
        (1, 1, 11, 30.0),
        (1, 2, 10, 220.0),
        (2, 2, 11, 230.0),
        (2, 1, 10, 80.0),
    ]
    edge_cases = [(2, 3, 12, 0.0), (2, None, 11, 40.0), (2, 4, None, None)]
    return frame(
        spark,
        [
            make_transaction(tx_id, *row)
            for tx_id, row in enumerate(payments + edge_cases)
        ],
        TRANSACTIONS,
    )


def test_batch_features_match_hand_computed_values(history):
    assert_same_rows(
        compute_batch_features(history)
        .select("transaction_id", *FEATURES[2:])
        .collect(),
        [
            (0, 40.0, 310 / 3, 2, 0.25, 3 / 31),
            (1, 40.0, 100.0, 2, 0.75, 0.3),
            (2, 225.0, 310 / 3, 2, 220 / 225, 66 / 31),
            (3, 225.0, 100.0, 2, 230 / 225, 2.3),
            (4, 40.0, 310 / 3, 2, 2.0, 24 / 31),
            (5, 0.0, 0.0, 1, None, None),
            (6, None, 100.0, None, None, 0.4),
            (7, None, None, 0, None, None),
        ],
    )


def test_point_in_time_features_exclude_same_day_and_future_rows(history):
    customer_df = point_in_time_features(history).filter("customer_id = 1")
    assert collect_sorted_rows(
        customer_df.select("transaction_id", *FEATURES[2:6])
    ) == [
        (0, None, None, 0, None),
        (1, None, None, 0, None),
        (4, 20.0, 115.0, 2, 4.0),
    ]


def test_standardize_matches_mllib_scaler(history):
    assembled_df = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(
        standardize(filter_usable_rows(compute_batch_features(history)))
    )
    scaler = StandardScaler(inputCol="raw", outputCol="expected", withMean=True).fit(
        assembled_df
    )
    for row in scaler.transform(assembled_df).collect():
        np.testing.assert_allclose(
            row.scaled_features, row.expected.toArray(), atol=1e-12
        )


def test_scaler_stddev_is_zero_for_rounding_noise_or_single_row(spark):
    noisy_df = frame(spark, [(0.3,) * 7, (0.1 + 0.2,) * 7], FEATURES_SCHEMA)
    assert fit_scaler(noisy_df).stddevs == (0.0,) * 7
    assert fit_scaler(noisy_df.limit(1)) == Scaler(1, (0.3,) * 7, (0.0,) * 7)


def test_standardize_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="no rows"):
        standardize(frame(spark, [], FEATURES_SCHEMA))


def test_drift_is_detected_only_for_shifted_feature(spark):
    baseline_df = spark.range(1_000).selectExpr(
        *(f"double(id % 100) AS {name}" for name in FEATURES)
    )
    shifted_df = baseline_df.withColumn("f_tx_amount", baseline_df.f_tx_amount * 3)
    psi = dict(
        compute_feature_drift(baseline_df, shifted_df)
        .select("feature", "psi")
        .collect()
    )
    assert psi.pop("f_tx_amount") > 0.25 and psi == dict.fromkeys(FEATURES[1:], 0.0)

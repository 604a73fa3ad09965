"""Tests for message encoding, decoding and scoring. All payloads are synthetic; many are intentionally malformed."""

import json

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, struct, to_json

from tests.compare import collect_sorted_rows
from tests.tables import frame
from txrisk.operators.messages import (
    score_messages,
    decode_vectors,
    encode_vectors,
    find_unencodable_vectors,
)
from txrisk.schemas import MESSAGES, VALIDATION_SET, VECTOR_COL
from txrisk.sources.mllib import model_from_mllib


def test_vectors_round_trip_to_nearest_float32(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(2_000, 7)) * 10.0 ** rng.integers(
        -46, 37, size=(2_000, 7)
    )
    vectors_df = frame(
        spark,
        [(sample_id, list(row), None) for sample_id, row in enumerate(values)],
        VALIDATION_SET,
    )
    decoded_df = decode_vectors(encode_vectors(vectors_df, ["sample_id"])).selectExpr(
        "int(key)", VECTOR_COL
    )
    assert [vector for _, vector in collect_sorted_rows(decoded_df)] == values.astype(
        np.float32
    ).tolist()


def test_every_vector_is_encoded_or_reported_as_unencodable(spark):
    vectors_df = frame(
        spark,
        [(0, [1.0] * 7, 0), (1, [1e39] * 7, 0), (2, [1.0], 0), (3, None, 0)],
        VALIDATION_SET,
    )
    assert collect_sorted_rows(
        encode_vectors(vectors_df, ["sample_id", "tx_fraud"]).select("key")
    ) == [("0:0",)]
    assert collect_sorted_rows(
        find_unencodable_vectors(vectors_df).select("sample_id", "reason")
    ) == [
        (1, "beyond_32_bits"),
        (2, "incomplete"),
        (3, "incomplete"),
    ]


def test_malformed_payloads_are_marked_invalid_and_never_executed(spark, tmp_path):
    invalid_items = (
        "null",
        '"1"',
        "NaN",
        "Infinity",
        "3.5e38",
        "1+1",
        "01",
        "1.",
        "1f",
        "[1]",
        "",
    )
    payloads = [f"[{item},0,0,0,0,0,0]" for item in invalid_items] + [
        json.dumps([0] * length) for length in (0, 6, 8, 5_000)
    ]
    payloads += [None, "", "[0,0,0,0,0,0,0", "[0,0,0,0,0,0,0,]", "[0,0,0,0,0,0,0]]"]
    payloads += [f"open({str(tmp_path / 'ran')!r}, 'w')"]
    decoded_df = decode_vectors(
        frame(spark, [{"value": payload} for payload in payloads], MESSAGES)
    )
    assert collect_sorted_rows(decoded_df.select("status", VECTOR_COL)) == [
        ("invalid", None)
    ] * len(payloads)
    assert not (tmp_path / "ran").exists()


def test_response_json_matches_mllib_prediction(spark):
    rng = np.random.default_rng(6)
    rows = [
        (sample_id, list(rng.integers(-40, 40, size=7) / 8), sample_id % 2)
        for sample_id in range(40)
    ]
    arrays_df = frame(spark, rows, VALIDATION_SET).coalesce(1)
    vectors_df = arrays_df.withColumn(
        "scaledFeatures", array_to_vector(col(VECTOR_COL))
    )
    mllib_model = LogisticRegression(
        featuresCol="scaledFeatures", labelCol="tx_fraud", maxIter=3
    ).fit(vectors_df)
    json_col = to_json(
        struct("scaledFeatures", "rawPrediction", "probability", "prediction")
    )
    expected_by_key = dict(
        mllib_model.transform(vectors_df)
        .select(col("sample_id").cast("string"), json_col)
        .collect()
    )

    responses_df = score_messages(
        encode_vectors(vectors_df, ["sample_id"]),
        model_from_mllib(mllib_model),
        version=3,
    )
    for key, value, headers in responses_df.collect():
        actual, expected = json.loads(value), json.loads(expected_by_key.pop(key))
        assert actual.pop("prediction") == expected.pop("prediction")
        assert actual == {
            name: {"type": 1, "values": pytest.approx(vector["values"])}
            for name, vector in expected.items()
        }
        assert headers == {"status": "ok", "model_version": "3"}
    assert not expected_by_key

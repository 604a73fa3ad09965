from dataclasses import asdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from tests import brute_force
from tests.execution import SimulatedJobFailure, stop
from tests.tables import get_file_mtimes, march_date, version, write_parquet_file
from txrisk import schemas
from txrisk.operators.curves import TRAINING_METRICS
from txrisk.operators.sampling import split_stratified
from txrisk.operators.training import SingleClassError
from txrisk.plans import training
from txrisk.sources.registry import ModelNotFound, Registry, create_registry
from txrisk.sources.saved_models import load_model


def make_examples(seed: int) -> list[dict]:
    """Generate labeled feature vectors whose labels depend mostly on the first feature."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(400, 7))
    labels = 3 * vectors[:, 0] + rng.logistic(size=400) > 2
    return [
        dict(
            tx_date=march_date(1),
            transaction_id=i,
            scaled_features=list(vector),
            tx_fraud=int(labels[i]),
        )
        for i, vector in enumerate(vectors)
    ]


def compute_reference_f1(spark, paths: dict[str, str]) -> float:
    """Fit a reference model with Newton's method on the job's train split and return its validation F1."""
    split_df = split_stratified(
        spark.read.parquet(paths["features"]), schemas.TRANSACTION_KEY
    )
    train_pdf = split_df.where("split = 'train'").toPandas()
    validation_pdf = pd.read_parquet(paths["validation"])
    weights = brute_force.fit_logistic_weights(
        np.stack(train_pdf.scaled_features), train_pdf.tx_fraud.to_numpy()
    )
    return brute_force.compute_f1(
        validation_pdf.tx_fraud,
        brute_force.compute_margins(np.stack(validation_pdf.scaled_features), weights)
        > 0,
    )


def registry_of(spark, root_dir, *versions: dict) -> str:
    source_path = write_parquet_file(
        root_dir / "old.parquet", versions, schemas.MODEL_VERSIONS
    )
    create_registry(spark, str(root_dir / "registry"), source_path)
    return str(root_dir / "registry")


def stages(spark, registry_path: str) -> dict[int, str]:
    return {
        entry.version: entry.stage
        for entry in Registry(spark, registry_path).versions("vector_model")
    }


@pytest.fixture
def folders(spark, tmp_path) -> dict[str, str]:
    return dict(
        features=write_parquet_file(
            tmp_path / "features.parquet", make_examples(1), schemas.FEATURE_TABLE
        ),
        validation=write_parquet_file(
            tmp_path / "validation.parquet", make_examples(2), schemas.VALIDATION_SET
        ),
        registry=registry_of(
            spark, tmp_path, version("vector_model", 3, "Production", [0.0, 1.0], 0.0)
        ),
        models=str(tmp_path / "models"),
    )


def test_retry_after_failure_promotes_without_registering_duplicate_version(
    spark, folders, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(training, "promote_model", stop)
        training.retrain(spark, **folders, run_id="week-1")
    assert stages(spark, folders["registry"]) == {3: "Production", 4: "None"}

    decision = training.retrain(spark, **folders, run_id="week-1")
    assert decision.promoted and decision.latest_mean_f1 > decision.production_mean_f1
    assert decision.latest_mean_f1 == pytest.approx(
        compute_reference_f1(spark, folders), abs=0.005
    )
    assert stages(spark, folders["registry"]) == {3: "Archived", 4: "Production"}

    run_dir = f"{folders['models']}/vector_model/week-1"
    assert Registry(spark, folders["registry"]).get("vector_model").model == load_model(
        spark, f"{run_dir}/model"
    )
    metrics = {
        (split, metric): value
        for split, metric, value in spark.read.parquet(f"{run_dir}/metrics").collect()
    }
    assert set(metrics) == {
        (split, metric) for split in ("train", "test") for metric in TRAINING_METRICS
    }
    assert metrics["test", "roc_auc"] > 0.85

    mtimes_after_promotion = get_file_mtimes(folders["registry"])
    assert not training.retrain(spark, **folders, run_id="week-1").promoted
    assert get_file_mtimes(folders["registry"]) == mtimes_after_promotion
    assert spark.read.parquet(f"{run_dir}/verdict").first().asDict() == asdict(decision)


def test_failed_training_leaves_the_registry_unchanged(spark, folders, tmp_path):
    write_parquet_file(
        tmp_path / "features.parquet",
        [row | {"tx_fraud": 0} for row in make_examples(1)],
        schemas.FEATURE_TABLE,
    )
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(SingleClassError):
        training.retrain(spark, **folders, run_id="week-1")
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_promotion_requires_production_model_and_rejects_worse_candidate(
    spark, tmp_path
):
    better_version = version("vector_model", 1, "None", [3.0], -2.0)
    worse_version = version("vector_model", 2, "None", [0.0, 1.0], 0.0)
    registry_path = registry_of(spark, tmp_path, better_version, worse_version)
    validation_path = write_parquet_file(
        tmp_path / "validation.parquet", make_examples(2), schemas.VALIDATION_SET
    )
    with pytest.raises(ModelNotFound):
        training.promote_model(spark, validation_path, registry_path)

    training.set_production(spark, registry_path, "vector_model", 1)
    decision = training.promote_model(spark, validation_path, registry_path)
    assert not decision.promoted and decision.t_value > 0 and decision.p_value > 0.99
    assert stages(spark, registry_path) == {1: "Production", 2: "None"}


def test_stored_metrics_match_mllib_without_binning(spark, tmp_path):
    rows = [
        row | {"tx_date": march_date(day)}
        for day in range(12)
        for row in make_examples(day)
    ]
    features_path = write_parquet_file(
        tmp_path / "features.parquet", rows, schemas.FEATURE_TABLE
    )
    scored_df = training.train_model(spark, features_path, str(tmp_path / "run"))
    scored_df = scored_df.selectExpr(
        "split", "tx_fraud AS label", "margin AS rawPrediction", "double(prediction)"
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
    for split, metric, value in spark.read.parquet(f"{tmp_path}/run/metrics").collect():
        assert value == pytest.approx(
            evaluators[metric].evaluate(scored_df.where(scored_df.split == split)),
            abs=1e-12,
        )

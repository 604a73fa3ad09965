import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, when

from tests.compare import collect_sorted_rows
from tests.tables import get_file_mtimes, frame, make_transaction
from txrisk import schemas
from txrisk.operators.scoring import score
from txrisk.plans.interchange import (
    adopt_assets,
    export_model,
    import_model,
    import_transactions,
    import_validation_set,
)
from txrisk.plans.loading import transaction_store
from txrisk.schemas import VECTOR_COL
from txrisk.sources.mllib import model_from_mllib
from txrisk.sources.registry import ModelNotFound, Registry, create_registry


@pytest.fixture(scope="module")
def examples(spark):
    """Return a DataFrame with an MLlib vector and two feature columns, named as an external job might name them."""
    rng = np.random.default_rng(9)
    rows = [
        (sample_id, list(rng.normal(5, 3, size=7)), sample_id % 2)
        for sample_id in range(60)
    ]
    columns = {
        "scaledFeatures": array_to_vector(col(VECTOR_COL)),
        "f_terminal_amount_ratio": col(VECTOR_COL)[0],
        "f_TX_AMOUNT": col(VECTOR_COL)[1] * 100,
    }
    return frame(spark, rows, schemas.VALIDATION_SET).coalesce(1).withColumns(columns)


@pytest.mark.parametrize("name", ["vector_model", "request_model"])
def test_imported_model_matches_mllib_predictions(spark, examples, tmp_path, name):
    classifier = LogisticRegression(labelCol="tx_fraud", maxIter=3)
    assembler = VectorAssembler(
        inputCols=["f_terminal_amount_ratio", "f_TX_AMOUNT"], outputCol="raw"
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    pipeline = Pipeline(stages=[assembler, scaler, classifier])
    mllib_model = (
        pipeline
        if name == "request_model"
        else classifier.setFeaturesCol("scaledFeatures")
    ).fit(examples)
    mllib_model.save(str(tmp_path / "model"))
    create_registry(spark, str(tmp_path / "registry"))

    entry = import_model(
        spark, str(tmp_path / "model"), str(tmp_path / "registry"), run_id="import"
    )

    assert (entry.name, entry.version) == (name, 1)
    scored_df = score(
        mllib_model.transform(examples),
        entry.model,
        VECTOR_COL if name == "vector_model" else None,
        "our_",
    )
    for row in scored_df.collect():
        assert row.our_probability == pytest.approx(row.probability[1], abs=1e-12)
        assert row.our_prediction == row.prediction


def test_rejects_nonlinear_pipeline_stage(examples):
    mllib_model = LogisticRegression(
        featuresCol="scaledFeatures", labelCol="tx_fraud", maxIter=1
    ).fit(examples)
    with pytest.raises(ValueError, match="Normalizer"):
        model_from_mllib(PipelineModel([Normalizer(), mllib_model]))


def test_imports_mllib_vectors_as_validation_set(spark, examples, tmp_path):
    null_first_row_exprs = {
        name: when(col("sample_id") > 0, col(name))
        for name in ("scaledFeatures", VECTOR_COL)
    }
    source_df = examples.withColumns(null_first_row_exprs)
    source_df.selectExpr(
        "scaledFeatures", "bigint(tx_fraud) AS TX_FRAUD"
    ).write.parquet(str(tmp_path / "old"))
    imported_df = import_validation_set(
        spark, str(tmp_path / "old"), str(tmp_path / "validation")
    )
    assert (
        imported_df.schema == schemas.VALIDATION_SET
        and imported_df.select("sample_id").distinct().count() == 60
    )
    assert collect_sorted_rows(imported_df.drop("sample_id")) == collect_sorted_rows(
        source_df.select(VECTOR_COL, "tx_fraud")
    )


def test_imports_transactions_with_different_schema_and_partitioning(spark, tmp_path):
    expected_df = frame(
        spark,
        [make_transaction(0, 1, fraud=1), make_transaction(1_439, 2, amount=None)],
        schemas.TRANSACTIONS,
    )
    cast_df = expected_df.withColumns(
        {
            "tx_fraud": expected_df.tx_fraud.cast("long"),
            "date": expected_df.tx_date.cast("string"),
        }
    )
    source_df = cast_df.drop("tx_date").withColumnsRenamed(
        {name: name.upper() for name in expected_df.columns}
    )
    source_df.write.partitionBy("date").parquet(str(tmp_path / "old"))
    import_transactions(spark, str(tmp_path / "old"), str(tmp_path / "store"))
    assert collect_sorted_rows(
        transaction_store(spark, str(tmp_path / "store"))
        .read()
        .select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    ("name", "kind"),
    [("vector_model", LogisticRegressionModel), ("request_model", PipelineModel)],
)
def test_exported_model_loads_and_scores_with_plain_mllib(
    spark, examples, awkward_dir, tmp_path, name, kind
):
    registry_path = f"{awkward_dir}/model_versions.parquet"
    model = Registry(spark, registry_path).get(name).model
    for _ in range(2):
        export_path = export_model(spark, registry_path, str(tmp_path), name, "latest")
    mllib_model = kind.load(export_path)
    feature_cols = {
        feature: col(VECTOR_COL)[index]
        for index, feature in enumerate(schemas.FEATURES)
    }
    predictions_df = mllib_model.transform(
        examples.select(VECTOR_COL, "scaledFeatures").withColumns(feature_cols)
    )
    for row in score(
        predictions_df, model, VECTOR_COL if name == "vector_model" else None, "our_"
    ).collect():
        assert (row.rawPrediction[1], row.prediction) == pytest.approx(
            (row.our_margin, row.our_prediction), abs=1e-12
        )
    imported_model = model_from_mllib(mllib_model)
    assert (imported_model.coefficients, imported_model.intercept) == (
        model.coefficients,
        model.intercept,
    )


def test_export_raises_on_missing_model_or_unrelated_data_at_target(
    spark, awkward_dir, tmp_path
):
    registry_path = f"{awkward_dir}/model_versions.parquet"
    with pytest.raises(ModelNotFound):
        export_model(spark, registry_path, str(tmp_path), version="99")
    (tmp_path / "vector_model-4" / "data").mkdir(parents=True)
    with pytest.raises(ValueError, match="something other"):
        export_model(spark, registry_path, str(tmp_path))


def test_adopt_assets_is_idempotent_and_requires_all_sources(
    spark, examples, awkward_dir, tmp_path
):
    source_paths = [f"{tmp_path}/old/store", f"{tmp_path}/old/validation"]
    target_paths = [
        f"{tmp_path}/new/{name}" for name in ("store", "validation", "registry")
    ]
    frame(spark, [make_transaction(0, 1)] * 2, schemas.TRANSACTIONS).write.parquet(
        source_paths[0]
    )
    examples.select("scaledFeatures", "tx_fraud").write.parquet(source_paths[1])
    with pytest.raises(FileNotFoundError):
        adopt_assets(spark, *source_paths, f"{tmp_path}/old/no model", *target_paths)
    assert not get_file_mtimes(tmp_path / "new")

    source_paths.append(
        export_model(spark, f"{awkward_dir}/model_versions.parquet", f"{tmp_path}/old")
    )
    source_mtimes = get_file_mtimes(tmp_path / "old")
    for _ in range(2):
        adopt_assets(spark, *source_paths, *target_paths)
    assert get_file_mtimes(tmp_path / "old") == source_mtimes
    assert sorted(spark.read.parquet(target_paths[0]).columns) == sorted(
        schemas.TRANSACTIONS.names
    )
    assert [spark.read.parquet(path).count() for path in target_paths[:2]] == [2, 60]
    (entry,) = Registry(spark, target_paths[2]).versions("vector_model")
    assert (entry.version, entry.stage) == (1, "Production")

"""Convert between MLlib models and the plain weights stored in the registry."""

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import StandardScalerModel, VectorAssembler
from pyspark.sql import SparkSession

from txrisk.models import LogisticModel, feature_position
from txrisk.schemas import FEATURES
from txrisk.sources import files


def load_mllib_model(spark: SparkSession, path: str) -> Model:
    """Load the MLlib logistic regression model or fitted pipeline saved at ``path``."""
    return (
        PipelineModel
        if "stages" in files.list_names(spark, path)
        else LogisticRegressionModel
    ).load(path)


def save_mllib_model(spark: SparkSession, mllib_model: Model, path: str) -> None:
    """Save a model in Spark's native format, overwriting any existing model. Raise if ``path`` holds other data."""
    if set(files.list_names(spark, path)) not in (
        set(),
        {"metadata"},
        {"metadata", "data"},
        {"metadata", "stages"},
    ):
        raise ValueError(
            f"{path} holds something other than a saved model, so it is not replaced."
        )
    mllib_model.write().overwrite().save(path)


def model_to_mllib(
    spark: SparkSession, model: LogisticModel, vector_col: str | None
) -> Model:
    """Build a fitted MLlib model with exactly the weights of ``model``.

    With ``vector_col``, return a classifier over that column, whose MLlib vectors must hold all features in order.
    Otherwise, return a pipeline that first assembles the model's feature columns.
    """
    names = [FEATURES[feature_position(name)] for name in model.feature_names]
    weights_by_name = dict(zip(names, model.coefficients, strict=True))
    weights = [
        weights_by_name.get(name, 0.0) for name in (FEATURES if vector_col else names)
    ]
    # MLlib's Python API can only fit or load a classifier, so construct it in the JVM.
    jvm_spark = spark._jvm.org.apache.spark
    coefficients = jvm_spark.mllib.linalg.Vectors.parse(
        str(weights).replace(" ", "")
    ).asML()
    java_model = jvm_spark.ml.classification.LogisticRegressionModel(
        "fraud_classifier", coefficients, model.intercept
    )
    lr_model = LogisticRegressionModel(java_model).setFeaturesCol(
        vector_col or "features"
    )
    return (
        lr_model
        if vector_col
        else PipelineModel(
            [VectorAssembler(inputCols=names, outputCol="features"), lr_model]
        )
    )


def expects_feature_columns(mllib_model: Model) -> bool:
    """Return whether the model assembles its own vectors from unscaled feature columns, as a request model does."""
    return isinstance(_stages(mllib_model)[0], VectorAssembler)


def model_from_mllib(mllib_model: Model) -> LogisticModel:
    """Extract weights that reproduce the margins of a binary logistic regression, or of a pipeline ending in one.

    The pipeline may start with a ``VectorAssembler`` and may include standard scalers. Without an assembler,
    the input vectors must hold all features in order.
    """
    *feature_stages, classifier = _stages(mllib_model)
    names = (
        tuple(feature_stages.pop(0).getInputCols())
        if expects_feature_columns(mllib_model)
        else FEATURES
    )
    if not isinstance(
        classifier, LogisticRegressionModel
    ) or classifier.numFeatures != len(names):
        raise ValueError(
            f"Expected a logistic regression over {len(names)} features, not {classifier}."
        )
    model = LogisticModel(
        tuple(FEATURES[feature_position(name)] for name in names),
        tuple(classifier.coefficients.toArray().tolist()),
        classifier.intercept,
    )
    for stage in reversed(feature_stages):
        if not isinstance(stage, StandardScalerModel):
            raise ValueError(
                f"A {type(stage).__name__} cannot be folded into a model's weights."
            )
        means = (
            stage.mean.toArray().tolist() if stage.getWithMean() else [0.0] * len(names)
        )
        stddevs = (
            stage.std.toArray().tolist() if stage.getWithStd() else [1.0] * len(names)
        )
        model = model.for_unscaled_inputs(means, stddevs)
    return model


def _stages(mllib_model: Model) -> list:
    return (
        mllib_model.stages if isinstance(mllib_model, PipelineModel) else [mllib_model]
    )

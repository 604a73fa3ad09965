"""Import tables and models from plain Spark and MLlib jobs, and export features and models to them."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, when
from pyspark.sql.types import DateType, IntegerType, LongType

from txrisk import schemas
from txrisk.functions.times import payment_date
from txrisk.operators.scoring import score
from txrisk.plans.features import feature_table
from txrisk.plans.loading import transaction_store
from txrisk.schemas import VECTOR_COL
from txrisk.session import run_concurrently
from txrisk.sources import files
from txrisk.sources.dated import DatePartitionedTable
from txrisk.sources.mllib import (
    load_mllib_model,
    model_from_mllib,
    model_to_mllib,
    expects_feature_columns,
    save_mllib_model,
)
from txrisk.sources.registry import (
    PRODUCTION,
    REQUEST_MODEL,
    UNSTAGED,
    VECTOR_MODEL,
    ModelVersion,
    Registry,
    create_registry,
)
from txrisk.sources.tables import read_table, replace_table

MLLIB_VECTOR = "scaledFeatures"

MLLIB_FEATURES = schemas.schema_of(
    tx_date=DateType(),
    transaction_id=LongType(),
    tx_fraud=IntegerType(),
    **{MLLIB_VECTOR: VectorUDT()},
)

# Integer columns are declared as long because Spark widens any narrower integer type on read.
_EXTERNAL_TRANSACTIONS = schemas.schema_of(
    **{
        field.name.upper(): (
            LongType() if field.dataType == IntegerType() else field.dataType
        )
        for field in schemas.TRANSACTIONS
        if field.name != "tx_date"
    }
)


def adopt_assets(
    spark: SparkSession,
    old_store: str,
    old_validation: str,
    old_model: str,
    store: str,
    validation: str,
    registry: str,
) -> None:
    """Migrate a legacy deployment's transaction store, validation set and production model.

    The legacy assets are only read, and if one is missing nothing is written. The migration is idempotent: a rerun
    adds no rows or versions, and any model promoted in the meantime stays in production.
    """
    for asset_path in (old_store, old_validation, old_model):
        if not files.list_names(spark, asset_path):
            raise FileNotFoundError(f"There is nothing to take over at {asset_path}.")
    create_registry(spark, registry)
    model_version, *_ = run_concurrently(
        spark,
        lambda: import_model(spark, old_model, registry, run_id="adopted"),
        lambda: import_transactions(spark, old_store, store),
        lambda: import_validation_set(spark, old_validation, validation),
    )
    if model_version.stage == UNSTAGED:
        Registry(spark, registry).promote(model_version.name, model_version.version)


def control_totals(
    spark: SparkSession, store: str, validation: str, registry: str
) -> DataFrame:
    """Compute control totals for reconciling a migration.

    Each ``asset`` gets counts of rows, distinct ids, frauds and unlabelled rows, plus a ``total``.
    The store has one ``part`` per date and sums its amounts. The validation set sums its squared vector elements.
    The production vector model is checked on the validation rows that it flags, and sums their margins.
    """

    def build_agg_exprs(id_col: str, value_expr: str) -> list[Column]:
        return [
            expr("count(*) AS n_rows"),
            expr(f"count(DISTINCT {id_col}) AS n_ids"),
            expr("count_if(tx_fraud = 1) AS n_frauds"),
            expr("count_if(tx_fraud IS NULL) AS n_unlabelled"),
            expr(f"coalesce(sum({value_expr}), 0D) AS total"),
        ]

    grouped_by_date = (
        transaction_store(spark, store).read().groupBy(expr("string(tx_date) AS part"))
    )
    validation_df = read_table(spark, validation, schemas.VALIDATION_SET)
    flagged_df = score(
        validation_df,
        Registry(spark, registry).get(VECTOR_MODEL, PRODUCTION).model,
        VECTOR_COL,
    ).filter("margin > 0")
    squared_norm_expr = (
        f"aggregate({VECTOR_COL}, 0D, (sum, value) -> sum + value * value)"
    )
    return (
        grouped_by_date.agg(*build_agg_exprs("transaction_id", "tx_amount"))
        .selectExpr("'transactions' AS asset", "*")
        .unionAll(
            validation_df.agg(
                *build_agg_exprs("sample_id", squared_norm_expr)
            ).selectExpr("'validation'", "'all'", "*")
        )
        .unionAll(
            flagged_df.agg(*build_agg_exprs("sample_id", "margin")).selectExpr(
                "'model'", "'all'", "*"
            )
        )
    )


def import_transactions(spark: SparkSession, source: str, store: str) -> None:
    """Import labelled transactions from an external table, overwriting their date partitions in the store.

    Column names may be in any case and numeric types of any width. The date is derived from ``tx_datetime``.
    """
    source_df = read_table(spark, source, _EXTERNAL_TRANSACTIONS).withColumn(
        "TX_DATE", payment_date()
    )
    columns = (
        col(field.name.upper()).cast(field.dataType).alias(field.name)
        for field in schemas.TRANSACTIONS
    )
    DatePartitionedTable(spark, store, schemas.TRANSACTIONS).land(
        source_df.select(*columns)
    )


def import_validation_set(
    spark: SparkSession, source: str, validation: str, column: str = MLLIB_VECTOR
) -> DataFrame:
    """Overwrite the validation set with a table of labelled MLlib vectors, assigning each row a ``sample_id``."""
    vector = col(column)
    examples_df = read_table(
        spark, source, schemas.schema_of(**{column: VectorUDT()}, TX_FRAUD=LongType())
    ).select(
        monotonically_increasing_id().alias("sample_id"),
        when(vector.isNotNull(), vector_to_array(vector)).alias(VECTOR_COL),
        col("TX_FRAUD").cast("int").alias("tx_fraud"),
    )
    return replace_table(examples_df, validation)


def import_model(
    spark: SparkSession,
    source: str,
    registry: str,
    run_id: str,
    name: str | None = None,
) -> ModelVersion:
    """Register a saved MLlib logistic regression, or a pipeline that ends in one, as a new version.

    By default a pipeline that assembles feature columns becomes a request model, and anything else a
    vector model. The import is idempotent for a given ``run_id``.
    """
    mllib_model = load_mllib_model(spark, source)
    name = name or (
        REQUEST_MODEL if expects_feature_columns(mllib_model) else VECTOR_MODEL
    )
    return Registry(spark, registry).register(
        name, model_from_mllib(mllib_model), run_id
    )


def export_model(
    spark: SparkSession,
    registry: str,
    output: str,
    name: str = VECTOR_MODEL,
    version: str = PRODUCTION,
) -> str:
    """Save a registered model in Spark's native format, for jobs that load and apply it without this library.

    ``version`` is a number, a stage or "latest". Each version is written to its own directory under ``output``,
    overwriting any previous export, and that path is returned. A request model becomes a pipeline that reads the
    feature columns, and any other a ``LogisticRegressionModel`` that reads the vector column ``scaledFeatures``.
    """
    model_version = Registry(spark, registry).get(name, version)
    export_path = f"{output}/{name}-{model_version.version}"
    save_mllib_model(
        spark,
        model_to_mllib(
            spark, model_version.model, None if name == REQUEST_MODEL else MLLIB_VECTOR
        ),
        export_path,
    )
    return export_path


def export_features(spark: SparkSession, features: str, output: str) -> DataFrame:
    """Export the feature table, partitioned by date, with its feature arrays converted to MLlib vectors."""
    target = DatePartitionedTable(spark, output, MLLIB_FEATURES)
    features_df = feature_table(spark, features).read(missing_ok=True)
    target.land(features_df.withColumn(MLLIB_VECTOR, array_to_vector(col(VECTOR_COL))))
    return target.read()

"""Schemas for every table that the jobs read or write, and the feature order."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Model inputs, in the order used by every stored or transmitted vector.
FEATURES = (
    "f_tx_amount",
    "f_tx_time_seconds",
    "f_mean_customer_tx_amount",
    "f_mean_terminal_tx_amount",
    "f_unq_terminals_per_customer",
    "f_customer_amount_ratio",
    "f_terminal_amount_ratio",
)

# The array column that holds the standardised features.
VECTOR_COL = "scaled_features"

# Column names for the standardised features when unpacked for reporting.
SCALED_FEATURES = (
    "z_amount",
    "z_seconds",
    "z_customer_mean",
    "z_terminal_mean",
    "z_terminals",
    "z_customer_ratio",
    "z_terminal_ratio",
)


def schema_of(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if any, followed by ``columns``."""
    base_fields = base.fields if base else []
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


PAYMENT_FEED = schema_of(
    tx_datetime=TimestampNTZType(),
    customer_id=LongType(),
    terminal_id=LongType(),
    tx_amount=DoubleType(),
    received_at=TimestampNTZType(),
)

LABELLED_FEED = schema_of(
    PAYMENT_FEED,
    tx_date=DateType(),
    tx_fraud=IntegerType(),
    tx_fraud_scenario=IntegerType(),
)

TRANSACTIONS = schema_of(
    tx_date=DateType(),
    transaction_id=LongType(),
    tx_datetime=TimestampNTZType(),
    customer_id=LongType(),
    terminal_id=LongType(),
    tx_amount=DoubleType(),
    tx_time_seconds=LongType(),
    tx_time_days=LongType(),
    tx_fraud=IntegerType(),
    tx_fraud_scenario=IntegerType(),
)

# Transaction IDs restart with every load, so a composite key is needed to identify a transaction.
TRANSACTION_KEY = ("tx_date", "transaction_id")

# The daily load also records how it changed each amount. These columns are null for imported history.
TRANSACTION_STORE = schema_of(
    TRANSACTIONS, original_amount=DoubleType(), picks=IntegerType()
)

INCIDENTS = schema_of(
    start_date=DateType(), terminal_id=LongType(), customer_id=LongType()
)

CUSTOMER_PROFILES = schema_of(
    customer_id=LongType(),
    x_customer_id=DoubleType(),
    y_customer_id=DoubleType(),
    mean_amount=DoubleType(),
    std_amount=DoubleType(),
    mean_nb_tx_per_day=DoubleType(),
)

TERMINAL_PROFILES = schema_of(
    terminal_id=LongType(), x_terminal_id=DoubleType(), y_terminal_id=DoubleType()
)

# ``batch_mark`` is the batch's starting watermark (exclusive). Rows with the same value share aggregates and a scaler.
FEATURE_TABLE = schema_of(
    tx_date=DateType(),
    transaction_id=LongType(),
    tx_fraud=IntegerType(),
    scaled_features=ArrayType(DoubleType()),
    batch_mark=DateType(),
)

VALIDATION_SET = schema_of(
    sample_id=LongType(),
    scaled_features=ArrayType(DoubleType()),
    tx_fraud=IntegerType(),
)

SCORES = schema_of(
    tx_date=DateType(),
    transaction_id=LongType(),
    tx_fraud=IntegerType(),
    margin=DoubleType(),
    probability=DoubleType(),
    prediction=IntegerType(),
)

CUSTOMER_FEATURES = schema_of(
    customer_id=LongType(),
    f_mean_customer_tx_amount=DoubleType(),
    f_unq_terminals_per_customer=LongType(),
)

TERMINAL_FEATURES = schema_of(
    terminal_id=LongType(), f_mean_terminal_tx_amount=DoubleType()
)

# External lookup files may contain duplicate IDs; ``row_no`` records the original row order.
CUSTOMER_LOOKUP = schema_of(CUSTOMER_FEATURES, row_no=LongType())
TERMINAL_LOOKUP = schema_of(TERMINAL_FEATURES, row_no=LongType())

REQUEST_LOG = schema_of(
    request_id=LongType(),
    received_at=TimestampNTZType(),
    transaction_id=LongType(),
    body=StringType(),
)

RESPONSES = schema_of(
    request_id=LongType(),
    transaction_id=LongType(),
    status=StringType(),
    is_fraud=IntegerType(),
)

# Responses with the lookup values used for scoring.
EXPLAINED_RESPONSES = schema_of(
    request_id=LongType(),
    transaction_id=LongType(),
    status=StringType(),
    f_mean_customer_tx_amount=DoubleType(),
    f_mean_terminal_tx_amount=DoubleType(),
    f_unq_terminals_per_customer=LongType(),
    is_fraud=IntegerType(),
)

# Sum and count of non-null payment amounts per customer and terminal. Both lookup tables are derived from these.
VISITS = schema_of(
    customer_id=LongType(),
    terminal_id=LongType(),
    spent=DoubleType(),
    payments=LongType(),
)

COUNTERS = schema_of(counter=StringType(), entity=StringType(), total=LongType())

MESSAGE_LOG = schema_of(
    message_id=LongType(), sent_at=TimestampNTZType(), payload=StringType()
)

MESSAGES = schema_of(
    key=StringType(), value=StringType(), headers=MapType(StringType(), StringType())
)

MODEL = schema_of(
    feature_names=ArrayType(StringType()),
    coefficients=ArrayType(DoubleType()),
    intercept=DoubleType(),
)

MODEL_VERSIONS = schema_of(
    MODEL, model_name=StringType(), model_version=LongType(), model_stage=StringType()
)

# ``run_id`` identifies the training run that registered a version. It is null for imported versions.
REGISTRY = schema_of(MODEL_VERSIONS, run_id=StringType())

PROMOTION_RESULT = schema_of(
    production_version=LongType(),
    latest_version=LongType(),
    production_mean_f1=DoubleType(),
    latest_mean_f1=DoubleType(),
    t_value=DoubleType(),
    p_value=DoubleType(),
    promoted=BooleanType(),
)

SCALER = schema_of(
    feature_no=IntegerType(),
    feature_name=StringType(),
    n_rows=LongType(),
    feature_mean=DoubleType(),
    feature_stddev=DoubleType(),
)

TUNING = schema_of(
    c=DoubleType(),
    fold=IntegerType(),
    n_train=LongType(),
    n_test=LongType(),
    coefficients=ArrayType(DoubleType()),
    intercept=DoubleType(),
    test_pr_auc=DoubleType(),
    chosen=BooleanType(),
)

FEATURE_RANKING = schema_of(
    feature_no=IntegerType(),
    full_loss=DoubleType(),
    loss_without=DoubleType(),
    importance=DoubleType(),
    importance_rank=IntegerType(),
    closest_feature=IntegerType(),
    closest_correlation=DoubleType(),
    label_correlation=DoubleType(),
)

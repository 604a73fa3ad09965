"""Streaming queries over feature messages and the payment feed."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from txrisk import schemas
from txrisk.functions.vectors import is_complete_vector, unpack_vector
from txrisk.operators.messages import decode_responses, decode_vectors
from txrisk.operators.scoring import score
from txrisk.plans.features import build_features
from txrisk.plans.lookups import CUSTOMERS, TERMINALS
from txrisk.plans.serving import VectorTable, publish_vectors
from txrisk.plans.site import Site
from txrisk.queries.folder import DataFolder
from txrisk.schemas import VECTOR_COL
from txrisk.session import new_scratch_path
from txrisk.sources.registry import VECTOR_MODEL
from txrisk.sources.topics import (
    KafkaTopic,
    MessageLog,
    MessageSource,
    Topic,
    log_to_messages,
)
from txrisk.streaming.payments import (
    label_payment_stream,
    track_customer_features,
    track_terminal_features,
)
from txrisk.streaming.running import await_all, read_appended_table
from txrisk.streaming.vectors import score_vector_stream

KAFKA_SERVERS_SETTING = "spark.txrisk.kafkaServers"

_RESPONSE_COLUMNS = (
    "bigint(key) AS message_id",
    "status",
    "margin",
    "probability",
    "prediction",
    "answer",
)


def decode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each logged message into a feature vector, flagging malformed messages as invalid."""
    decoded_df = decode_vectors(
        DataFolder(spark, data_dir).read("feature_messages"), "payload"
    )
    return decoded_df.select("message_id", "status", *unpack_vector(VECTOR_COL))


def publish_feature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the validation vectors to the scorer's input topic and return each payload with its decoded vector."""
    deployment = _create_deployment_with_messages(DataFolder(spark, data_dir))
    published_df = decode_vectors(deployment.questions.read(spark))
    return published_df.select(
        expr("bigint(key) AS sample_id"),
        expr("value AS payload"),
        *unpack_vector(VECTOR_COL),
    )


def publish_feature_table(
    spark: SparkSession, data_dir: str, batch_size: int = 1_000
) -> DataFrame:
    """Publish two sampled batches and one full batch, then return each vector in the topic with its batch IDs."""
    deployment = Site(new_scratch_path(spark, "feature-messages"))
    build_features(
        spark,
        DataFolder(spark, data_dir).path("card_transactions"),
        deployment.features,
        deployment.rejects,
    )
    for batch_id, sample_size in enumerate((batch_size, batch_size, None), start=1):
        publish_vectors(
            spark,
            deployment.features,
            deployment.questions,
            f"{deployment.root}/unsent",
            about=sample_size,
            batch=batch_id,
        )
    batch_ids = expr("sort_array(collect_list(int(headers['batch']))) AS batches")
    return decode_vectors(
        deployment.questions.read(spark).groupBy("key", "value").agg(batch_ids)
    ).select(
        expr("date(split_part(key, ':', 1)) AS tx_date"),
        expr("bigint(split_part(key, ':', 2)) AS transaction_id"),
        "batches",
        expr("value AS payload"),
        *unpack_vector(VECTOR_COL),
    )


def stream_score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming scorer on the message log and return its response to each message."""
    data = DataFolder(spark, data_dir)
    deployment = Site(new_scratch_path(spark, "vector-stream"))
    message_log = MessageLog(data.path("feature_messages"))
    return _run_scorer_and_read_responses(
        data, message_log, deployment.answers, deployment
    ).selectExpr(*_RESPONSE_COLUMNS)


def broker_score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the logged messages to a new input topic, score them and read the responses from an output topic.

    Uses the Kafka brokers in ``spark.txrisk.kafkaServers``, or directory-backed topics if that is unset.
    The ``transport`` column records which was used.
    """
    data = DataFolder(spark, data_dir)
    deployment = Site(new_scratch_path(spark, "broker-stream"))
    transport = "folder"
    input_topic = deployment.questions
    output_topic = deployment.answers
    if servers := spark.conf.get(KAFKA_SERVERS_SETTING, None):
        prefix = f"txrisk-{uuid.uuid4().hex}"
        transport = "kafka"
        input_topic = KafkaTopic(servers, f"{prefix}-in")
        output_topic = KafkaTopic(servers, f"{prefix}-out")
    input_topic.publish(log_to_messages(data.read("feature_messages")))
    responses_df = _run_scorer_and_read_responses(
        data, input_topic, output_topic, deployment
    )
    if servers:
        # Kafka may deliver a message twice after a failure.
        responses_df = responses_df.dropDuplicates(["key"])
    return responses_df.selectExpr(*_RESPONSE_COLUMNS, f"'{transport}' AS transport")


def message_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete validation vector's direct score and its score after a round trip through the topics."""
    data = DataFolder(spark, data_dir)
    deployment = _create_deployment_with_messages(data)
    round_trip_df = _run_scorer_and_read_responses(
        data, deployment.questions, deployment.answers, deployment
    ).selectExpr(
        "bigint(key) AS sample_id",
        "probability AS wire_probability",
        "prediction AS wire_prediction",
    )
    vectors_df = data.read("validation_set").filter(is_complete_vector(VECTOR_COL))
    direct_df = score(
        vectors_df, data.registry().get(VECTOR_MODEL).model, VECTOR_COL, "direct_"
    )
    return direct_df.drop(VECTOR_COL, "direct_margin").join(
        round_trip_df, "sample_id", "left"
    )


def stream_label_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed through the amount and terminal labelling rules and return the date-partitioned output."""
    input_paths = DataFolder(spark, data_dir).paths("payment_feed", "incidents")
    output_dir = new_scratch_path(spark, "label-stream")
    labelled_path = f"{output_dir}/labelled"
    await_all(
        *label_payment_stream(
            spark,
            *input_paths,
            labelled_path,
            f"{output_dir}/undated",
            f"{output_dir}/checkpoint",
            drain=True,
        )
    )
    return read_appended_table(spark, labelled_path, schemas.LABELLED_FEED)


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed into an initially empty customer lookup table and return its final state."""
    feed_path = DataFolder(spark, data_dir).path("payment_feed")
    output_dir = new_scratch_path(spark, "customer-stream")
    track_customer_features(
        spark,
        feed_path,
        f"{output_dir}/customers",
        f"{output_dir}/checkpoint",
        drain=True,
    ).awaitTermination()
    return CUSTOMERS.table(spark, f"{output_dir}/customers").read()


def stream_terminal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed into an initially empty terminal lookup table and return its final state."""
    feed_path = DataFolder(spark, data_dir).path("payment_feed")
    output_dir = new_scratch_path(spark, "terminal-stream")
    track_terminal_features(
        spark,
        feed_path,
        f"{output_dir}/terminals",
        f"{output_dir}/checkpoint",
        drain=True,
    ).awaitTermination()
    return TERMINALS.table(spark, f"{output_dir}/terminals").read()


def _create_deployment_with_messages(data: DataFolder) -> Site:
    deployment = Site(new_scratch_path(data.spark, "messages"))
    unsent_path = f"{deployment.root}/unsent"
    publish_vectors(
        data.spark,
        data.path("validation_set"),
        deployment.questions,
        unsent_path,
        VectorTable.VALIDATION,
    )
    return deployment


def _run_scorer_and_read_responses(
    data: DataFolder, questions: MessageSource, answers: Topic, deployment: Site
) -> DataFrame:
    registry_path = data.path("model_versions")
    score_vector_stream(
        data.spark,
        questions,
        answers,
        registry_path,
        deployment.scorer_checkpoint,
        drain=True,
    ).awaitTermination()
    return decode_responses(answers.read(data.spark))

"""Message topics. On every transport, a message has a string ``key`` and ``value`` and a string map of ``headers``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, map_concat
from pyspark.sql.streaming import DataStreamWriter

from txrisk import schemas
from txrisk.session import shuffle_partitions
from txrisk.sources import files
from txrisk.sources.tables import read_table, stream_table

NO_HEADERS = "CAST(map() AS map<string, string>) AS headers"


class MessageSource(Protocol):
    """A streaming source of messages."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the earliest. Messages that expire before being read are skipped."""


class Topic(MessageSource, Protocol):
    """A writable message source. A topic has either batch publishers or a single streaming writer."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files. Streaming writes are exactly-once."""

    path: str

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return stream_table(
            spark, self.path, schemas.MESSAGES, ignoreMissingFiles="true"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, schemas.MESSAGES)

    def publish(self, messages: DataFrame) -> None:
        messages.select(*schemas.MESSAGES.names).write.mode("append").parquet(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select(*schemas.MESSAGES.names)
            .writeStream.format("parquet")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. Delivery is at-least-once, so consumers must deduplicate by key.

    ``options``, such as ``kafka.security.protocol``, are passed to the connector unchanged.
    """

    connector: ClassVar[str] = "kafka"

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_messages_per_batch: int = 100_000_000

    def source_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the connector options for reading from the earliest retained offset."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            # Lets Spark split a skewed Kafka partition across tasks.
            "minPartitions": str(shuffle_partitions(spark)),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the connector options for writing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def subscribe(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format(self.connector).option(
            "maxOffsetsPerTrigger", self.max_messages_per_batch
        )
        return from_kafka_records(reader.options(**self.source_options(spark)).load())

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format(self.connector)
            .options(**self.source_options(spark))
            .load()
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format(self.connector).options(
            **self.sink_options()
        ).save(mode="append")

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_records(messages)
            .writeStream.format(self.connector)
            .options(**self.sink_options())
        )


@dataclass(frozen=True)
class MessageLog:
    """An archived topic: a table of ``message_id`` and ``payload``, streamed in place."""

    path: str

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return log_to_messages(
            stream_table(
                spark, self.path, schemas.MESSAGE_LOG, ignoreMissingFiles="true"
            )
        )


def with_batch_header(messages: DataFrame, batch_id: str) -> DataFrame:
    """Add a ``batch`` header containing ``batch_id`` to each message."""
    return messages.withColumn(
        "headers", map_concat("headers", create_map(lit("batch"), lit(batch_id)))
    )


def publish_once(
    topic: Topic, messages: DataFrame, batch_id: str, marker_dir: str
) -> None:
    """Publish a named batch of messages with distinct keys, unless the folder ``markers`` says that this was done.

    After a stop midway the topic is read, and only the messages that it lacks are sent.
    """
    spark = messages.sparkSession
    markers = files.list_names(spark, marker_dir)
    if f"{batch_id}.published" in markers:
        return
    if f"{batch_id}.begun" in markers:
        messages = messages.join(
            topic.read(spark).filter(col("headers")["batch"] == batch_id),
            "key",
            "left_anti",
        )
    else:
        # Ensure the topic exists so that a retry can read it.
        topic.publish(messages.limit(0))
        files.create_marker(spark, f"{marker_dir}/{batch_id}.begun")
    topic.publish(with_batch_header(messages, batch_id))
    files.create_marker(spark, f"{marker_dir}/{batch_id}.published")


def log_to_messages(message_log: DataFrame) -> DataFrame:
    """Convert message log rows to messages keyed by ``message_id``."""
    return message_log.selectExpr(
        "string(message_id) AS key", "payload AS value", NO_HEADERS
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema that the Kafka sink expects."""
    return messages.selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "map_entries(CAST(headers AS map<string, binary>)) AS headers",
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, keeping the last value of any duplicate header."""
    headers_expr = """aggregate(
        coalesce(headers, array()), CAST(map() AS map<string, string>),
        (seen, header) -> map_concat(map_filter(seen, (name, text) -> name != header.key),
                                     map(header.key, string(header.value))))"""
    return records.selectExpr(
        "string(key) AS key", "string(value) AS value", f"{headers_expr} AS headers"
    )


def open_topic(address: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name[?option=value&...]`` or at a directory path."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    url = urlsplit(address)
    topic_name = url.path.removeprefix("/")
    if not url.netloc or not topic_name:
        raise ValueError("A Kafka address must have the form kafka://host:port/topic.")
    return KafkaTopic(url.netloc, topic_name, dict(parse_qsl(url.query)))


def open_source(address: str) -> MessageSource:
    """Like :func:`open_topic`, but also accept ``log:PATH`` for an archived message log."""
    return (
        MessageLog(address.removeprefix("log:"))
        if address.startswith("log:")
        else open_topic(address)
    )

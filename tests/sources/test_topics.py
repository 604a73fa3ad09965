"""Topic tests. No broker runs, so Kafka coverage is limited to connector options and records. Hostnames are fake."""

import pytest

from tests.compare import collect_sorted_rows
from tests.tables import frame
from txrisk.operators.messages import decode_responses
from txrisk.schemas import MESSAGES
from txrisk.sources.topics import (
    FolderTopic,
    KafkaTopic,
    MessageLog,
    from_kafka_records,
    open_source,
    open_topic,
    to_kafka_records,
)
from txrisk.streaming.vectors import score_vector_stream

KAFKA_RECORD_SCHEMA = (
    "struct<key:binary,value:binary,headers:array<struct<key:string,value:binary>>>"
)


class ParquetKafkaStub(KafkaTopic):
    """Kafka topic stub that stores records as Parquet files under the directory given by ``servers``."""

    connector = "parquet"

    def source_options(self, spark):
        return super().source_options(spark) | {"path": f"{self.servers}/{self.name}"}

    def sink_options(self):
        return super().sink_options() | {"path": f"{self.servers}/{self.name}"}


def test_uri_scheme_selects_transport():
    servers = "one.invalid:9092,two.invalid:9092"
    assert open_topic(f"kafka://{servers}/in") == KafkaTopic(servers, "in")
    assert open_source("hdfs:///topics/in") == FolderTopic("hdfs:///topics/in")
    assert open_source("log:/archive") == MessageLog("/archive")
    with pytest.raises(ValueError, match="kafka://"):
        open_topic("kafka://one.invalid:9092")


def test_kafka_source_starts_at_earliest_offset_and_tolerates_expired_offsets(spark):
    topic = KafkaTopic("one.invalid:9092", "in")
    expected_options = {
        "subscribe": "in",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert expected_options.items() <= topic.source_options(spark).items()
    assert topic.sink_options() == {
        "kafka.bootstrap.servers": "one.invalid:9092",
        "topic": "in",
    }


def test_uri_query_parameters_become_connector_options(spark):
    topic = open_topic("kafka://one.invalid:9093/in?kafka.security.protocol=SSL")
    assert topic.source_options(spark)["kafka.security.protocol"] == "SSL"
    assert (
        topic.sink_options()["kafka.security.protocol"] == "SSL" and topic.name == "in"
    )


def test_messages_round_trip_through_kafka_records(spark):
    messages = [("1", "[1,2] ñ", {"status": "ok"}), (None, None, {})]
    records_df = to_kafka_records(frame(spark, messages, MESSAGES))
    assert records_df.schema.simpleString() == KAFKA_RECORD_SCHEMA
    assert [tuple(row) for row in from_kafka_records(records_df).collect()] == messages


def test_handles_missing_or_duplicate_headers_from_other_producers(spark):
    duplicate_headers = [{"key": "a", "value": b"1"}, {"key": "a", "value": b"2"}]
    records_df = frame(
        spark,
        [(None, b"[]", None), (None, b"[]", duplicate_headers)],
        KAFKA_RECORD_SCHEMA,
    )
    assert [row.headers for row in from_kafka_records(records_df).collect()] == [
        {},
        {"a": "2"},
    ]


def test_scoring_stream_reads_and_writes_kafka_records(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.schemaInference", "true")
    request_topic = ParquetKafkaStub(str(tmp_path), "in")
    response_topic = ParquetKafkaStub(str(tmp_path), "out")
    for key, payload in (("a", "[0,0,0,0,0,0,0]"), ("b", None)):
        request_topic.publish(frame(session, [(key, payload, {})], MESSAGES))
    registry_path = f"{awkward_dir}/model_versions.parquet"
    score_vector_stream(
        session,
        request_topic,
        response_topic,
        registry_path,
        f"{tmp_path}/checkpoint",
        drain=True,
    ).awaitTermination()
    responses_df = decode_responses(response_topic.read(session)).select(
        "key", "status", "margin"
    )
    assert collect_sorted_rows(responses_df) == [
        ("a", "ok", -1.5),
        ("b", "invalid", None),
    ]

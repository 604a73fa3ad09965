"""Streaming job that scores feature messages."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators.messages import score_messages
from txrisk.sources.registry import LATEST, VECTOR_MODEL, Registry
from txrisk.sources.topics import MessageSource, Topic
from txrisk.streaming.running import start


def score_vector_stream(
    spark: SparkSession,
    questions: MessageSource,
    answers: Topic,
    registry: str,
    checkpoint: str,
    name: str = VECTOR_MODEL,
    version: str = LATEST,
    drain: bool = False,
) -> StreamingQuery:
    """Publish a response to each feature message. Malformed messages get an error response and do not fail the stream.

    The model is loaded once at startup. To switch models, restart from the same checkpoint: messages
    that were already processed are not scored again.
    """
    model_version = Registry(spark, registry).get(name, version)
    responses = score_messages(
        questions.subscribe(spark), model_version.model, model_version.version
    )
    return start(answers.stream_writer(responses), checkpoint, drain)

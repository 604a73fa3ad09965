"""Batch scoring of requests and stored transactions, and publishing of vectors to the streaming scorer."""

import logging
from collections.abc import Callable
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txrisk import schemas
from txrisk.functions.draws import DEFAULT_SEED
from txrisk.operators.features import compute_batch_features, filter_usable_rows
from txrisk.operators.messages import encode_vectors, find_unencodable_vectors
from txrisk.operators.requests import answer_requests, validate_requests
from txrisk.operators.sampling import sample_approx
from txrisk.operators.scoring import score
from txrisk.plans.features import feature_table
from txrisk.plans.loading import transaction_store
from txrisk.plans.lookups import load_entity_features
from txrisk.session import checkpoint, run_concurrently
from txrisk.sources.dated import DatePartitionedTable
from txrisk.sources.registry import LATEST, REQUEST_MODEL, Registry
from txrisk.sources.tables import read_table, replace_table
from txrisk.sources.topics import Topic, with_batch_header

log = logging.getLogger(__name__)

# Request bodies can be large, so checkpoint them only for failed requests, whose bodies are written out.
_FAILED_BODY = "CASE WHEN status != 'ok' THEN body END AS body"


class VectorTable(StrEnum):
    """The tables that hold feature vectors."""

    FEATURES = "features"
    VALIDATION = "validation"


def check_requests(
    spark: SparkSession, requests: str, quarantine: str, strict_ids: bool = False
) -> DataFrame:
    """Validate a request log and write the invalid requests, with their raw body, to a quarantine table.

    Returns all parsed requests, both valid and invalid.
    """
    validated_df = validate_requests(
        read_table(spark, requests, schemas.REQUEST_LOG), strict_ids
    )
    checkpointed_df = checkpoint(
        validated_df.selectExpr("* EXCEPT (body)", _FAILED_BODY)
    )
    replace_table(
        checkpointed_df.filter("status != 'ok'").select(
            *schemas.REQUEST_LOG.names, "reason"
        ),
        quarantine,
    )
    return checkpointed_df.drop("body")


def load_service(
    spark: SparkSession,
    customers: str,
    terminals: str,
    registry: str,
    name: str,
    version: str,
    streaming: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Load the model and lookup tables once, and return a transform that scores a batch or micro-batch of requests."""
    entry, entity_features = run_concurrently(
        spark,
        lambda: Registry(spark, registry).get(name, version),
        lambda: load_entity_features(spark, customers, terminals),
    )
    if streaming:
        entity_features = entity_features.for_many_joins()
    return lambda requests_df: answer_requests(
        validate_requests(requests_df), entity_features, entry.model
    )


def score_requests(
    spark: SparkSession,
    requests: str,
    customers: str,
    terminals: str,
    registry: str,
    output: str,
    name: str = REQUEST_MODEL,
    version: str = LATEST,
) -> DataFrame:
    """Score every request in a log with a registered model, using its latest version by default.

    Overwrites two tables in the output folder: ``answers``, with one row per request, and ``failures``,
    with the body and status of requests that couldn't be scored. Returns ``answers``.
    """
    scoring_fn = load_service(spark, customers, terminals, registry, name, version)
    scored_df = read_table(spark, requests, schemas.REQUEST_LOG).transform(scoring_fn)
    results_df = checkpoint(
        scored_df.selectExpr(*schemas.RESPONSES.names, "reason", _FAILED_BODY)
    )
    responses_df, _ = run_concurrently(
        spark,
        lambda: replace_table(
            results_df.select(*schemas.RESPONSES.names), f"{output}/answers"
        ),
        lambda: replace_table(
            results_df.filter("status != 'ok'").drop("is_fraud"), f"{output}/failures"
        ),
    )
    return responses_df


def score_history(
    spark: SparkSession,
    store: str,
    registry: str,
    scores: str,
    name: str = REQUEST_MODEL,
    version: str = LATEST,
) -> DataFrame:
    """Score all usable stored transactions with a request model, overwriting their date partitions in the score table."""
    entry, features_df = run_concurrently(
        spark,
        lambda: Registry(spark, registry).get(name, version),
        lambda: compute_batch_features(transaction_store(spark, store).read()),
    )
    table = DatePartitionedTable(spark, scores, schemas.SCORES)
    table.land(score(filter_usable_rows(features_df), entry.model))
    return table.read()


def publish_vectors(
    spark: SparkSession,
    vectors: str,
    topic: Topic,
    unsent: str,
    table: VectorTable = VectorTable.FEATURES,
    about: int | None = None,
    batch: int = 1,
    seed: int = DEFAULT_SEED,
) -> int:
    """Publish a table's feature vectors to the scorer's input topic, keyed by row ID.

    If ``about`` is set, only a random sample of roughly that many rows is sent, as test traffic. Each ``batch``
    number selects its own sample and is included in a message header.
    Overwrites the ``unsent`` table with the vectors that can't be encoded and returns their count.
    """
    if table == VectorTable.FEATURES:
        vectors_df, key_cols = (
            feature_table(spark, vectors).read(),
            schemas.TRANSACTION_KEY,
        )
    else:
        vectors_df, key_cols = read_table(spark, vectors, schemas.VALIDATION_SET), (
            "sample_id",
        )
    if about is not None:
        vectors_df = sample_approx(vectors_df, about, (*key_cols, lit(batch)), seed)
    _, unsent_count = run_concurrently(
        spark,
        lambda: topic.publish(
            with_batch_header(encode_vectors(vectors_df, key_cols), str(batch))
        ),
        lambda: replace_table(find_unencodable_vectors(vectors_df), unsent).count(),
    )
    log.info("%d vectors of %s could not be sent.", unsent_count, vectors)
    return unsent_count

"""Batch and streaming queries over the scoring service's request log."""

from pyspark.sql import DataFrame, SparkSession

from txrisk import schemas
from txrisk.operators import drift, requests
from txrisk.operators.features import (
    EntityFeatures,
    compute_batch_features,
    filter_usable_rows,
)
from txrisk.operators.scoring import score
from txrisk.plans import serving
from txrisk.plans.lookups import load_entity_features
from txrisk.queries.folder import DataFolder
from txrisk.session import run_concurrently, new_scratch_path
from txrisk.sources.registry import PRODUCTION, REQUEST_MODEL
from txrisk.streaming import service
from txrisk.streaming.requests import (
    count_request_stream,
    counter_table,
    score_request_stream,
)
from txrisk.streaming.running import await_all, read_appended_table

_SERVICE_TABLES = (
    "request_log",
    "customer_lookup",
    "terminal_lookup",
    "model_versions",
)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request into typed fields, or flag it with the reason it failed schema validation."""
    log_path = DataFolder(spark, data_dir).path("request_log")
    return serving.check_requests(
        spark, log_path, new_scratch_path(spark, "invalid-requests")
    ).drop("received_at")


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid requests per customer and per terminal."""
    return requests.count_requests_by_entity(
        requests.filter_valid_requests(DataFolder(spark, data_dir).read("request_log"))
    )


def enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven features of each valid request whose customer and terminal are in the lookup tables."""
    matched = _load_enriched_requests(DataFolder(spark, data_dir)).filter(
        "known_customer AND known_terminal"
    )
    return matched.select("request_id", *schemas.FEATURES)


def unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid requests that can't be scored because their customer or terminal is unknown."""
    unmatched = _load_enriched_requests(DataFolder(spark, data_dir)).filter(
        "NOT (known_customer AND known_terminal)"
    )
    return unmatched.selectExpr(
        "request_id",
        "customer_id",
        "terminal_id",
        "NOT known_customer AS unknown_customer",
        "NOT known_terminal AS unknown_terminal",
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring service as a batch job and return the latest model's response to each request."""
    input_paths = DataFolder(spark, data_dir).paths(*_SERVICE_TABLES)
    return serving.score_requests(
        spark, *input_paths, new_scratch_path(spark, "answers")
    )


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid requests, scoring attempts, scoring errors and predicted frauds in the request log."""
    data = DataFolder(spark, data_dir)
    entities, registry = run_concurrently(spark, lambda: _entities(data), data.registry)
    validated = requests.validate_requests(data.read("request_log"))
    return requests.count_outcomes(
        requests.answer_requests(validated, entities, registry.get(REQUEST_MODEL).model)
    )


def shadow_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests on which the production and latest models disagree."""
    data = DataFolder(spark, data_dir)
    enriched, registry = run_concurrently(
        spark, lambda: _load_enriched_requests(data), data.registry
    )
    production = registry.get(REQUEST_MODEL, PRODUCTION)
    latest = registry.get(REQUEST_MODEL)
    scored = score(
        score(enriched.filter("status = 'ok'"), production.model, prefix="production_"),
        latest.model,
    )
    return scored.filter("production_prediction != prediction").selectExpr(
        "request_id",
        "tx_amount",
        "production_prediction AS production_is_fraud",
        "prediction AS latest_is_fraud",
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the history and the scored requests."""
    data = DataFolder(spark, data_dir)
    history = data.read("card_transactions")
    baseline, recent = run_concurrently(
        spark,
        lambda: compute_batch_features(history),
        lambda: _load_enriched_requests(data),
    )
    return drift.compute_feature_drift(
        filter_usable_rows(baseline), filter_usable_rows(recent)
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all available requests as a stream and return the response table."""
    input_paths = DataFolder(spark, data_dir).paths(*_SERVICE_TABLES)
    output_dir = new_scratch_path(spark, "request-stream")
    score_request_stream(
        spark,
        *input_paths,
        f"{output_dir}/answers",
        f"{output_dir}/checkpoint",
        drain=True,
    ).awaitTermination()
    return read_appended_table(spark, f"{output_dir}/answers", schemas.RESPONSES)


def stream_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available requests as a stream and return the service's running totals."""
    input_paths = DataFolder(spark, data_dir).paths(*_SERVICE_TABLES)
    output_dir = new_scratch_path(spark, "counter-stream")
    count_request_stream(
        spark,
        *input_paths,
        f"{output_dir}/counters",
        f"{output_dir}/checkpoint",
        drain=True,
    ).awaitTermination()
    return counter_table(spark, f"{output_dir}/counters").read()


def serve_with_live_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's response and lookup values, using start-of-day snapshots of lookups updated by the feed."""
    input_paths = DataFolder(spark, data_dir).paths(
        "card_transactions", "payment_feed", "request_log", "model_versions"
    )
    output_dir = new_scratch_path(spark, "service")
    await_all(
        *service.serve_with_live_lookups(
            spark, *input_paths, output_dir, f"{output_dir}/checkpoints", drain=True
        )
    )
    return read_appended_table(
        spark, f"{output_dir}/answers", schemas.EXPLAINED_RESPONSES
    )


def _entities(data: DataFolder) -> EntityFeatures:
    return load_entity_features(
        data.spark, *data.paths("customer_lookup", "terminal_lookup")
    )


def _load_enriched_requests(data: DataFolder) -> DataFrame:
    return requests.enrich_requests(
        requests.filter_valid_requests(data.read("request_log")), _entities(data)
    )

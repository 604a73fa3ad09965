"""Orchestrate the production pipelines: the daily load and feature build, and weekly model retraining."""

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DateType, LongType, StructType

from txrisk import schemas
from txrisk.functions.draws import DEFAULT_SEED
from txrisk.operators.arrivals import ONE_DAY
from txrisk.operators.messages import decode_responses, encode_vectors
from txrisk.operators.sampling import HOLDOUT_DAYS
from txrisk.plans.features import FeatureRun, build_features, feature_table
from txrisk.plans.loading import (
    LoadResult,
    land_batch,
    load_payments,
    replay_loads,
    transaction_store,
)
from txrisk.plans.site import Site
from txrisk.plans.training import PromotionResult, retrain, retrain_with_holdout
from txrisk.session import run_concurrently, run_pipelined
from txrisk.sources import files
from txrisk.sources.tables import create_small_df
from txrisk.sources.topics import publish_once
from txrisk.streaming.vectors import score_vector_stream

WEEK = timedelta(weeks=1)

_WEEK_TOTALS = schemas.schema_of(
    week_end=DateType(), loaded_rows=LongType(), feature_rows=LongType()
)
_WEEKS = StructType([*_WEEK_TOTALS, *schemas.PROMOTION_RESULT])


def import_history(spark: SparkSession, history: str, site: Site) -> FeatureRun:
    """Bootstrap a deployment from labelled history: load it into the store and build its features."""
    _, feature_run = run_concurrently(
        spark,
        lambda: land_batch(spark, history, site.store),
        lambda: build_features(spark, history, site.features, site.rejects),
    )
    return feature_run


def run_day(
    spark: SparkSession,
    feed: str,
    incidents: str,
    site: Site,
    as_of: date,
    seed: int = DEFAULT_SEED,
    reported_until: date | None = None,
) -> tuple[LoadResult, FeatureRun]:
    """Load and label the pending payments, then build features for the new dates.

    Each step reads the watermark of its own table, so after a failure between the two a rerun loads
    nothing and builds the missing features. Any unfinished reload is completed first.
    """
    if (
        interrupted_batch := transaction_store(spark, site.store).stopped_batch()
    ) and interrupted_batch.replaces():
        load_payments(
            spark,
            feed,
            incidents,
            site.store,
            site.set_aside,
            interrupted_batch.until,
            seed,
            after=interrupted_batch.mark,
        )
    _rebuild_reloaded_features(spark, site)
    load = load_payments(
        spark,
        feed,
        incidents,
        site.store,
        site.set_aside,
        as_of,
        seed,
        reported_until=reported_until,
    )
    return load, _build_features_for_load(spark, load, site)


def reload_days(
    spark: SparkSession,
    feed: str,
    incidents: str,
    site: Site,
    after: date,
    as_of: date,
    seed: int = DEFAULT_SEED,
) -> LoadResult:
    """Reload the dates after ``after``, including late-arriving payments, and rebuild their features.

    The store records each reload. If this job is interrupted, the next daily run completes it.
    """
    load = load_payments(
        spark, feed, incidents, site.store, site.set_aside, as_of, seed, after=after
    )
    _rebuild_reloaded_features(spark, site)
    _build_features_for_load(spark, load, site)
    return load


def _rebuild_reloaded_features(spark: SparkSession, site: Site) -> None:
    """Rebuild stale features for dates whose transaction ids and labels were reassigned by a reload."""
    completion_markers = files.list_names(spark, site.done)
    features = feature_table(spark, site.features)
    for batch in transaction_store(spark, site.store).batches():
        marker = f"features-of-reload-{batch.number}"
        if batch.landed and batch.replaces() and marker not in completion_markers:
            if interrupted_batch := features.stopped_batch():
                build_features(
                    spark,
                    site.store,
                    site.features,
                    site.rejects,
                    interrupted_batch.mark,
                    interrupted_batch.until,
                )
            until = min(batch.until, features.mark() or date.min)
            build_features(
                spark, site.store, site.features, site.rejects, batch.mark, until
            )
            files.create_marker(spark, f"{site.done}/{marker}")


def _build_features_for_load(
    spark: SparkSession, load: LoadResult, site: Site
) -> FeatureRun:
    if not transaction_store(spark, site.store).exists():
        return FeatureRun(mark=None, kept=0, rejected=0)
    return build_features(
        spark, site.store, site.features, site.rejects, until=load.new_mark
    )


def run_week(
    spark: SparkSession,
    site: Site,
    week_end: date,
    validation: str | None = None,
    holdout_days: int = HOLDOUT_DAYS,
    seed: int = DEFAULT_SEED,
) -> PromotionResult:
    """Retrain and validate, publish the week's vectors, and score all pending requests with the new version.

    Training data ends ``holdout_days`` before ``week_end``. The new version is evaluated on those days, unless another
    ``validation`` table is given. Retries are idempotent: they create no duplicate model versions or messages.
    """
    _rebuild_reloaded_features(spark, site)
    output_args = site.registry, site.models, str(week_end)
    if validation:
        promotion_result = retrain(
            spark,
            site.features,
            validation,
            *output_args,
            seed=seed,
            until=week_end - holdout_days * ONE_DAY,
        )
    else:
        promotion_result = retrain_with_holdout(
            spark,
            site.features,
            site.validation,
            *output_args,
            holdout_days,
            seed,
            week_end,
        )
    vectors_df = feature_table(spark, site.features).read(
        after=week_end - WEEK, until=week_end
    )
    publish_once(
        site.questions,
        encode_vectors(vectors_df, schemas.TRANSACTION_KEY),
        f"week-{week_end}",
        site.done,
    )
    scoring_query = score_vector_stream(
        spark,
        site.questions,
        site.answers,
        site.registry,
        site.scorer_checkpoint,
        drain=True,
    )
    scoring_query.awaitTermination()
    return promotion_result


def replay_weeks(
    spark: SparkSession,
    feed: str,
    incidents: str,
    validation: str,
    site: Site,
    first_day: date,
    weeks: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replay a deployment's pipelines over past weeks, using only the payments received by each run date.

    Every day loads payments and builds features, and every seventh also runs the weekly pipeline. Loads don't
    depend on features or models, so later loads run concurrently with those steps. Returns one row per week with
    the loaded row counts, the new version's comparison against production and its scoring counts.
    """
    run_dates = [first_day + offset * ONE_DAY for offset in range(weeks * WEEK.days)]
    week_ends = run_dates[WEEK.days - 1 :: WEEK.days]

    def run_downstream_jobs(
        load: LoadResult,
    ) -> tuple[LoadResult, FeatureRun, PromotionResult | None]:
        feature_run = _build_features_for_load(spark, load, site)
        run_date = load.window.as_of
        return (
            load,
            feature_run,
            (
                run_week(spark, site, run_date, validation, seed=seed)
                if run_date in week_ends
                else None
            ),
        )

    daily_loads = replay_loads(
        spark, feed, incidents, site.store, site.set_aside, run_dates, seed
    )
    daily_results = run_pipelined(spark, run_downstream_jobs, daily_loads)
    summaries = (
        _summarize_week(daily_results[start : start + WEEK.days])
        for start in range(0, len(run_dates), WEEK.days)
    )
    return _with_request_counts(
        create_small_df(spark, summaries, _WEEKS),
        decode_responses(site.answers.read(spark)),
    )


def _summarize_week(
    daily_results: list[tuple[LoadResult, FeatureRun, PromotionResult | None]],
) -> dict:
    loads, feature_runs, promotion_results = zip(*daily_results, strict=True)
    return {
        "week_end": loads[-1].window.as_of,
        "loaded_rows": sum(load.rows for load in loads),
        "feature_rows": sum(run.kept for run in feature_runs),
        **asdict(promotion_results[-1]),
    }


def _with_request_counts(weeks: DataFrame, answers: DataFrame) -> DataFrame:
    request_counts_df = answers.groupBy(
        col("model_version").alias("latest_version")
    ).agg(
        expr("count_if(status = 'ok') AS n_scored"),
        expr("count_if(status = 'invalid') AS n_invalid"),
        expr("count_if(prediction = 1) AS n_alerts"),
    )
    count_cols = request_counts_df.columns[1:]
    return (
        weeks.join(request_counts_df, "latest_version", "left")
        .select(*weeks.columns, *count_cols)
        .fillna(0, count_cols)
    )

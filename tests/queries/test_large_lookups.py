"""Tests that queries return the same rows under the plans used when lookup tables are too large to broadcast."""

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.execution import simulate_shuffle_loss
from tests.queries.statements import SQL_BY_QUERY
from txrisk.queries import evaluation, features, labeling, monitoring, requests, streams

# One query per lookup join pattern.
JOIN_QUERIES = (
    labeling.radius_join,
    labeling.incident_impact,
    features.prepare_features,
    features.point_in_time_features,
    monitoring.evaluation_report,
    requests.score_requests,
    requests.stream_counters,
    requests.serve_with_live_lookups,
    streams.stream_label_feed,
)


@pytest.mark.parametrize("query", JOIN_QUERIES)
def test_query_matches_reference_sql(spark, no_broadcasts, awkward_dir, query):
    df = query(spark, awkward_dir)
    assert_matches_sql(df.columns, df.collect(), SQL_BY_QUERY[query], awkward_dir)


@pytest.mark.parametrize(
    "query",
    [
        labeling.scenario_counts,
        features.transaction_features,
        evaluation.threshold_curve,
    ],
)
def test_result_is_unchanged_when_recomputed_after_shuffle_loss(
    spark, no_broadcasts, awkward_dir, query
):
    df = query(spark, awkward_dir)
    baseline_rows = df.collect()
    simulate_shuffle_loss(spark)
    assert_same_rows(df.collect(), baseline_rows, tolerance=0)

"""Tests that empty tables produce empty results or neutral aggregates, and raise only when fitting is required."""

import pytest

from tests import awkward_data
from tests.compare import assert_matches_sql
from tests.queries.statements import SQL_BY_QUERY
from txrisk.queries import (
    evaluation,
    features,
    labeling,
    loading,
    monitoring,
    requests,
    streams,
    training,
)
from txrisk.queries.folder import TABLES

# Queries that return rows even for empty input, plus one for each table type that is written and read back.
QUERIES_WITH_SQL = (
    loading.high_water_mark,
    features.fit_scaler,
    features.prepare_features,
    evaluation.roc_auc,
    evaluation.weighted_metrics,
    evaluation.class_metrics,
    monitoring.score_history,
    requests.outcome_counts,
    requests.serve_with_live_lookups,
    requests.stream_counters,
    streams.stream_label_feed,
    streams.stream_terminal_features,
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    empty_tables = {table: [] for table in TABLES if table != "model_versions"}
    return awkward_data.write_dataset(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.mark.parametrize("data_dir", ["empty_dir"], indirect=True)
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result, query, data_dir):
    assert_matches_sql(result.columns, result.rows, SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("data_dir", ["empty_dir"], indirect=True)
@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (loading.daily_load_with_features, []),
        (streams.publish_feature_table, []),
        (labeling.scenario_counts, [(0,) * 8]),
        (evaluation.bootstrap_gain_interval, [(0.0,) * 5]),
    ],
)
def test_randomized_queries_return_no_rows_or_zeros(result, rows):
    assert result.rows == rows


@pytest.mark.parametrize(
    "query", [features.scale_with_saved_scaler, training.fit_logistic]
)
def test_fitting_raises_on_empty_input(spark, empty_dir, query):
    with pytest.raises(ValueError, match="no rows"):
        query(spark, empty_dir)

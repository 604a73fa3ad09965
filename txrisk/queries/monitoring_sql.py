"""DuckDB reference SQL for the request model monitoring queries, run against the data folder's tables."""

from txrisk.queries.evaluation_sql import (
    CONFUSION_COUNTS,
    WEIGHTED_COLUMNS,
    trapezoid_auc_sql,
)
from txrisk.queries.features_sql import USABLE_HISTORY
from txrisk.schemas import FEATURES

_WEIGHTS = ", ".join(
    f"""coalesce(coefficients[list_position(feature_names, '{name}')],
                 coefficients[list_position(feature_names, '{name.removeprefix("f_")}')], 0) AS {name}"""
    for name in FEATURES
)
_REQUEST_MODELS = f"SELECT model_version, intercept, {_WEIGHTS} FROM model_versions WHERE model_name = 'request_model'"
LATEST_REQUEST_MODEL = f"{_REQUEST_MODELS} ORDER BY model_version DESC LIMIT 1"
PRODUCTION_REQUEST_MODEL = f"{_REQUEST_MODELS} AND model_stage = 'Production' ORDER BY model_version DESC LIMIT 1"


def model_scores_sql(models_sql: str, features_sql: str) -> str:
    """Build SQL that scores each feature row with each model, adding ``model_version`` and ``margin``."""
    terms = " + ".join(f"m.{name} * {name}" for name in FEATURES)
    return f"""
    SELECT * EXCLUDE (m), m.model_version, m.intercept + ({terms}) AS margin
    FROM (SELECT *, unnest((SELECT list(m) FROM ({models_sql}) m)) AS m FROM ({features_sql}))"""


_LABELLED_SCORES = model_scores_sql(
    _REQUEST_MODELS, f"FROM ({USABLE_HISTORY}) WHERE tx_fraud IN (0, 1)"
)

HISTORY_SCORES = f"""
SELECT tx_date, transaction_id, tx_fraud, margin, 1 / (1 + exp(-margin)) AS probability,
       (margin > 0)::INTEGER AS prediction
FROM ({model_scores_sql(LATEST_REQUEST_MODEL, USABLE_HISTORY)})
"""

METRICS_BY_SPLIT = f"""
WITH scored AS (
        SELECT *, if(tx_date >= (SELECT max(tx_date) FROM card_transactions) - 2, 'test', 'train') AS split
        FROM ({HISTORY_SCORES}) WHERE tx_fraud IN (0, 1)),
     metrics AS (
        SELECT split, roc_auc, CASE WHEN genuine > 0 THEN pr_auc END AS pr_auc, {WEIGHTED_COLUMNS}
        FROM ({trapezoid_auc_sql("FROM scored", "split")})
        JOIN (SELECT split, {CONFUSION_COUNTS} FROM scored GROUP BY split) USING (split))
FROM metrics UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (split))))
"""

# Exact AUC values, which the binned estimates must closely match.
EXACT_HISTORY_AUC = f"SELECT model_version, roc_auc, pr_auc FROM ({trapezoid_auc_sql(_LABELLED_SCORES, 'model_version')})"

METRICS_BY_DAY = f"""
SELECT model_version, tx_date, {CONFUSION_COUNTS}, coalesce(tp / nullif(tp + fp, 0), 0) AS alert_precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS fraud_recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM ({_LABELLED_SCORES}) GROUP BY model_version, tx_date
"""

RECALL_BY_SCENARIO = f"""
SELECT model_version, tx_fraud_scenario, count(*) AS n_frauds, count(*) FILTER (margin > 0) AS n_caught,
       n_caught / n_frauds AS fraud_recall, coalesce(sum(tx_amount) FILTER (margin <= 0), 0) AS missed_amount
FROM ({_LABELLED_SCORES}) WHERE tx_fraud = 1 AND tx_fraud_scenario IS NOT NULL GROUP BY model_version, tx_fraud_scenario
"""

CALIBRATION_BY_BIN = f"""
SELECT model_version, least(floor(probability * 10), 9)::INTEGER AS band, count(*) AS n_rows,
       avg(probability) AS predicted_share, avg(tx_fraud) AS fraud_share
FROM (SELECT *, 1 / (1 + exp(-margin)) AS probability FROM ({_LABELLED_SCORES})) GROUP BY model_version, band
"""

TOP_ALERTS_BY_DAY = f"""
SELECT tx_date, (row_number() OVER ranking)::INTEGER AS alert_rank, transaction_id, margin, tx_fraud,
       count(*) FILTER (tx_fraud = 1) OVER ranking / row_number() OVER ranking AS precision_so_far
FROM ({HISTORY_SCORES}) WINDOW ranking AS (PARTITION BY tx_date ORDER BY margin DESC, transaction_id)
QUALIFY alert_rank <= 20
"""

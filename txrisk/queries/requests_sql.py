"""DuckDB reference SQL for the request queries, run against the data folder's tables.

DuckDB's JSON reader accepts trailing commas and keeps the first value of a duplicate key, so such request
bodies are tested against Python's parser instead.
"""

from txrisk.queries.features_sql import (
    DEDUPLICATED_CUSTOMER_LOOKUP,
    DEDUPLICATED_TERMINAL_LOOKUP,
    USABLE_HISTORY,
)
from txrisk.queries.monitoring_sql import (
    LATEST_REQUEST_MODEL,
    PRODUCTION_REQUEST_MODEL,
    model_scores_sql,
)
from txrisk.schemas import FEATURES

JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _extract_number_sql(field: str) -> str:
    text_expr = f"(document ->> '$.{field}')"
    return f"""CASE WHEN regexp_full_match({text_expr}, '{JSON_NUMBER}') AND isfinite(TRY_CAST({text_expr} AS DOUBLE))
                    THEN {text_expr} END"""


def _parse_id_sql(text_expr: str) -> str:
    return f"""CASE WHEN {text_expr} ILIKE '%e%' THEN TRY_CAST(trunc({text_expr}::DOUBLE) AS BIGINT)
                    ELSE TRY_CAST(split_part({text_expr}, '.', 1) AS BIGINT) END"""


_VALID = f"""
    SELECT * FROM (
        SELECT request_id, amount::DOUBLE AS tx_amount, seconds::DOUBLE AS tx_time_seconds,
               {_parse_id_sql("terminal")} AS terminal_id, {_parse_id_sql("customer")} AS customer_id
        FROM (SELECT request_id, {_extract_number_sql("TX_AMOUNT")} AS amount, {_extract_number_sql("TX_TIME_SECONDS")} AS seconds,
                     {_extract_number_sql("TERMINAL_ID")} AS terminal, {_extract_number_sql("CUSTOMER_ID")} AS customer
              FROM (SELECT request_id, TRY_CAST(body AS JSON) AS document
                    FROM request_log WHERE transaction_id IS NOT NULL)))
    WHERE COLUMNS(*) IS NOT NULL"""

_REQUEST_WITH_FEATURES = """
    SELECT v.*, c.customer_id IS NULL AS unknown_customer, t.terminal_id IS NULL AS unknown_terminal,
           tx_amount AS f_tx_amount, tx_time_seconds AS f_tx_time_seconds,
           f_mean_customer_tx_amount, f_mean_terminal_tx_amount, f_unq_terminals_per_customer,
           tx_amount / nullif(f_mean_customer_tx_amount, 0) AS f_customer_amount_ratio,
           tx_amount / nullif(f_mean_terminal_tx_amount, 0) AS f_terminal_amount_ratio,
           CASE WHEN unknown_customer THEN 'unknown_customer' WHEN unknown_terminal THEN 'unknown_terminal'
                WHEN f_mean_customer_tx_amount != 0 AND f_mean_terminal_tx_amount != 0
                     AND f_unq_terminals_per_customer IS NOT NULL THEN 'ok'
                ELSE 'bad_features' END AS status"""

_ENRICHED = f"""{_REQUEST_WITH_FEATURES}
    FROM ({_VALID}) v
    LEFT JOIN ({DEDUPLICATED_CUSTOMER_LOOKUP}) c ON c.customer_id = v.customer_id
    LEFT JOIN ({DEDUPLICATED_TERMINAL_LOOKUP}) t ON t.terminal_id = v.terminal_id"""

# Covers all validation columns except ``reason``, which is free-form text.
PARSED_REQUESTS = f"""
SELECT request_id, transaction_id, if(tx_amount IS NULL, 'invalid', 'ok') AS status,
       tx_amount, tx_time_seconds, terminal_id, customer_id
FROM request_log LEFT JOIN ({_VALID}) USING (request_id)
"""

REQUEST_FEATURES = f"""
SELECT request_id, {", ".join(FEATURES)} FROM ({_ENRICHED}) WHERE NOT unknown_customer AND NOT unknown_terminal
"""

REQUESTS_WITH_UNKNOWN_IDS = f"""
SELECT request_id, customer_id, terminal_id, unknown_customer, unknown_terminal
FROM ({_ENRICHED}) WHERE unknown_customer OR unknown_terminal
"""

REQUESTS_PER_ENTITY = f"""
WITH valid AS ({_VALID})
SELECT 'customer' AS kind, customer_id AS entity_id, count(*) AS n_requests FROM valid GROUP BY customer_id
UNION ALL SELECT 'terminal', terminal_id, count(*) FROM valid GROUP BY terminal_id
"""

RESPONSES = f"""
SELECT request_id, transaction_id, coalesce(status, 'invalid') AS status,
       CASE WHEN status = 'ok' THEN (margin > 0)::INTEGER END AS is_fraud
FROM request_log LEFT JOIN ({model_scores_sql(LATEST_REQUEST_MODEL, _ENRICHED)}) USING (request_id)
"""

_ENRICHED_WITH_DAILY_LOOKUPS = f"""
    WITH calls AS (SELECT v.*, received_at::DATE AS morning FROM ({_VALID}) v JOIN request_log USING (request_id)),
         payments AS (SELECT customer_id, terminal_id, tx_amount, NULL AS received_at FROM card_transactions
                      UNION ALL SELECT customer_id, terminal_id, tx_amount, received_at FROM payment_feed),
         seen AS (FROM (SELECT DISTINCT morning FROM calls)
                  JOIN payments ON received_at IS NULL OR received_at < morning)
    {_REQUEST_WITH_FEATURES}
    FROM calls v
    LEFT JOIN (SELECT morning, customer_id, avg(tx_amount) AS f_mean_customer_tx_amount,
                      count(DISTINCT terminal_id) AS f_unq_terminals_per_customer
               FROM seen GROUP BY ALL) c ON c.morning = v.morning AND c.customer_id = v.customer_id
    LEFT JOIN (SELECT morning, terminal_id, avg(tx_amount) AS f_mean_terminal_tx_amount
               FROM seen GROUP BY ALL) t ON t.morning = v.morning AND t.terminal_id = v.terminal_id"""

RESPONSES_WITH_DAILY_LOOKUPS = f"""
SELECT request_id, transaction_id, coalesce(status, 'invalid') AS status,
       CASE WHEN status = 'ok' THEN f_mean_customer_tx_amount END AS f_mean_customer_tx_amount,
       CASE WHEN status = 'ok' THEN f_mean_terminal_tx_amount END AS f_mean_terminal_tx_amount,
       CASE WHEN status = 'ok' THEN f_unq_terminals_per_customer END AS f_unq_terminals_per_customer,
       CASE WHEN status = 'ok' THEN (margin > 0)::INTEGER END AS is_fraud
FROM request_log LEFT JOIN ({model_scores_sql(LATEST_REQUEST_MODEL, _ENRICHED_WITH_DAILY_LOOKUPS)}) USING (request_id)
"""

OUTCOME_TOTALS = f"""
SELECT count(*) AS n_requests, count(*) FILTER (status = 'invalid') AS n_invalid,
       count(*) FILTER (status != 'invalid') AS n_attempts,
       count(*) FILTER (status NOT IN ('ok', 'invalid')) AS n_errors,
       count(*) FILTER (is_fraud = 1) AS n_frauds
FROM ({RESPONSES})
"""

COUNTER_TOTALS = f"""
WITH outcomes AS ({OUTCOME_TOTALS})
FROM (SELECT kind || '_count' AS counter, entity_id::VARCHAR AS entity, n_requests AS total FROM ({REQUESTS_PER_ENTITY})
      UNION ALL SELECT 'attempt_count', 'all', n_attempts FROM outcomes
      UNION ALL SELECT 'error_count', 'all', n_errors FROM outcomes
      UNION ALL SELECT 'fraud_count', 'all', n_frauds FROM outcomes)
WHERE total > 0
"""

MODEL_DISAGREEMENTS = f"""
WITH scorable AS (FROM ({_ENRICHED}) WHERE status = 'ok')
SELECT request_id, latest.tx_amount, (production.margin > 0)::INTEGER AS production_is_fraud,
       (latest.margin > 0)::INTEGER AS latest_is_fraud
FROM ({model_scores_sql(PRODUCTION_REQUEST_MODEL, "FROM scorable")}) production
JOIN ({model_scores_sql(LATEST_REQUEST_MODEL, "FROM scorable")}) latest USING (request_id)
WHERE production_is_fraud != latest_is_fraud
"""

_FEATURE_VALUES = ", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURES)

FEATURE_STABILITY = f"""
WITH sides AS (SELECT {_FEATURE_VALUES}, 0 AS recent FROM ({USABLE_HISTORY})
               UNION ALL SELECT {_FEATURE_VALUES}, 1 FROM ({_ENRICHED}) WHERE status = 'ok'),
     observed AS (FROM sides UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (recent))))),
     stepped AS (SELECT *, floor(sign(x) * ln(1 + abs(x)) * 2048) AS step FROM observed),
     ranked AS (
        SELECT *, 2 * sum(1 - recent) OVER (PARTITION BY feature ORDER BY step)
                    - sum(1 - recent) OVER (PARTITION BY feature, step) AS twice_the_rank,
                  sum(1 - recent) OVER (PARTITION BY feature) AS ranks
        FROM stepped),
     shares AS (
        SELECT feature,
               greatest(sum(1 - recent) / sum(sum(1 - recent)) OVER (PARTITION BY feature), 0.0001) AS earlier,
               greatest(sum(recent) / sum(sum(recent)) OVER (PARTITION BY feature), 0.0001) AS later
        FROM ranked GROUP BY feature, least(5 * twice_the_rank // nullif(ranks, 0), 9))
SELECT feature, count(*) FILTER (recent = 0) AS n_history, count(*) FILTER (recent = 1) AS n_recent,
       avg(x) FILTER (recent = 0) AS history_mean, avg(x) FILTER (recent = 1) AS recent_mean,
       CASE WHEN n_history > 0 AND n_recent > 0 THEN any_value(shift) END AS psi
FROM observed
JOIN (SELECT feature, sum((later - earlier) * ln(later / earlier)) AS shift FROM shares GROUP BY 1) USING (feature)
GROUP BY feature
"""

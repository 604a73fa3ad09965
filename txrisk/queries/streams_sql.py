"""DuckDB SQL for the expected output of the message and payment streams, using the data directory's tables."""

from txrisk.queries.evaluation_sql import (
    IS_COMPLETE,
    LATEST_VECTOR_MODEL,
    vector_margin_sql,
)
from txrisk.queries.labeling_sql import PAYMENTS_FLAGGED_BY_TERMINAL
from txrisk.queries.requests_sql import JSON_NUMBER
from txrisk.schemas import SCALED_FEATURES

_VECTOR_COLUMNS = ", ".join(
    f"vector[{index}] AS {name}" for index, name in enumerate(SCALED_FEATURES, start=1)
)
_LATEST = f"(SELECT m FROM ({LATEST_VECTOR_MODEL}) m) AS m"

DECODED_MESSAGES = rf"""
SELECT message_id, sent_at,
       CASE WHEN len(items) = 7 AND len(list_filter(numbers, lambda x: isfinite(x))) = 7 THEN numbers END AS vector
FROM (SELECT *, list_transform(items, lambda item: TRY_CAST(
                    regexp_extract(item, '^[ \t\r\n]*({JSON_NUMBER})[ \t\r\n]*$', 1) AS FLOAT)) AS numbers
      FROM (SELECT *, string_split(regexp_extract(payload, '(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*$', 1), ',') AS items
            FROM feature_messages))
"""

MESSAGE_VECTORS = f"""
SELECT message_id, if(vector IS NULL, 'invalid', 'ok') AS status, {_VECTOR_COLUMNS} FROM ({DECODED_MESSAGES})
"""

# Published messages and responses omit the raw JSON because its number formatting is unspecified.
PUBLISHED_VECTORS = f"""
SELECT sample_id, {_VECTOR_COLUMNS}
FROM (SELECT sample_id, scaled_features::FLOAT[] AS vector FROM validation_set WHERE {IS_COMPLETE})
"""

MESSAGE_SCORES = f"""
SELECT message_id, if(vector IS NULL, 'invalid', 'ok') AS status, {vector_margin_sql("vector", "m")} AS margin,
       1 / (1 + exp(-margin)) AS probability, (margin > 0)::INTEGER AS prediction
FROM (SELECT *, {_LATEST} FROM ({DECODED_MESSAGES}))
"""

DIRECT_AND_SERIALIZED_SCORES = f"""
SELECT sample_id, tx_fraud, 1 / (1 + exp(-direct)) AS direct_probability, (direct > 0)::INTEGER AS direct_prediction,
       1 / (1 + exp(-wire)) AS wire_probability, (wire > 0)::INTEGER AS wire_prediction
FROM (SELECT *, {vector_margin_sql("scaled_features", "m")} AS direct, {vector_margin_sql("narrowed", "m")} AS wire
      FROM (SELECT *, scaled_features::FLOAT[] AS narrowed, {_LATEST} FROM validation_set WHERE {IS_COMPLETE}))
"""

FEED_LABELLED_BY_RULES = f"""
SELECT * EXCLUDE (compromised), tx_datetime::DATE AS tx_date,
       CASE WHEN compromised OR tx_amount > 220 THEN 1 ELSE 0 END AS tx_fraud,
       CASE WHEN compromised THEN 2 WHEN tx_amount > 220 THEN 1 ELSE 0 END AS tx_fraud_scenario
FROM ({PAYMENTS_FLAGGED_BY_TERMINAL}) WHERE tx_datetime IS NOT NULL
"""

FEED_CUSTOMER_STATISTICS = """
SELECT customer_id, avg(tx_amount) AS f_mean_customer_tx_amount,
       count(DISTINCT terminal_id) AS f_unq_terminals_per_customer
FROM payment_feed WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

FEED_TERMINAL_STATISTICS = """
SELECT terminal_id, avg(tx_amount) AS f_mean_terminal_tx_amount
FROM payment_feed WHERE terminal_id IS NOT NULL GROUP BY terminal_id
"""

"""DuckDB reference SQL for the profile and incident queries, run against the data folder's tables."""

_DISTANCE = (
    "sqrt((x_customer_id - x_terminal_id) ** 2 + (y_customer_id - y_terminal_id) ** 2)"
)

PAIRS_WITHIN_RADIUS = f"""
SELECT customer_id, terminal_id, {_DISTANCE} AS distance
FROM customer_profiles JOIN terminal_profiles
  ON x_terminal_id BETWEEN x_customer_id - 3 AND x_customer_id + 3 AND {_DISTANCE} < 3
"""

CUSTOMERS_WITH_TERMINALS = f"""
SELECT customer_profiles.*, coalesce(ids, []) AS available_terminals, coalesce(len(ids), 0) AS nb_terminals
FROM customer_profiles
LEFT JOIN (SELECT customer_id, list(terminal_id ORDER BY terminal_id) AS ids FROM ({PAIRS_WITHIN_RADIUS}) GROUP BY 1)
USING (customer_id)
"""

PAYMENTS_OUT_OF_RANGE = f"""
SELECT * FROM (
    SELECT tx_date, transaction_id, t.customer_id, t.terminal_id,
           CASE WHEN home.customer_id IS NULL THEN 'unknown_customer'
                WHEN site.terminal_id IS NULL THEN 'unknown_terminal'
                WHEN {_DISTANCE} IS NULL THEN 'no_position'
                WHEN {_DISTANCE} >= 3 THEN 'too_far' END AS reason,
           {_DISTANCE} AS distance
    FROM card_transactions t
    LEFT JOIN customer_profiles home ON home.customer_id = t.customer_id
    LEFT JOIN terminal_profiles site ON site.terminal_id = t.terminal_id
    WHERE t.customer_id IS NOT NULL AND t.terminal_id IS NOT NULL)
WHERE reason IS NOT NULL
"""

PAYMENTS_FLAGGED_BY_TERMINAL = """
SELECT *, EXISTS (SELECT 1 FROM incidents i
                  WHERE i.terminal_id = p.terminal_id
                    AND p.tx_datetime::DATE - i.start_date BETWEEN 0 AND 27) AS compromised
FROM payment_feed p
"""

PAYMENTS_OF_COMPROMISED_CUSTOMERS = """
SELECT start_date, p.*
FROM (SELECT DISTINCT customer_id, start_date FROM incidents) i
JOIN payment_feed p ON p.customer_id = i.customer_id AND p.tx_datetime::DATE - i.start_date BETWEEN 0 AND 13
"""

INCIDENT_SIZES = """
WITH payments AS (
        SELECT tx_datetime::DATE AS paid, customer_id, terminal_id, tx_amount FROM card_transactions
        UNION ALL SELECT tx_datetime::DATE, customer_id, terminal_id, tx_amount FROM payment_feed),
     sides AS (
        SELECT 'terminal' AS kind, terminal_id AS entity_id, customer_id AS counterpart, paid, tx_amount FROM payments
        UNION ALL SELECT 'customer', customer_id, terminal_id, paid, tx_amount FROM payments),
     reports AS (
        SELECT 'terminal' AS kind, terminal_id AS entity_id, start_date, start_date + 27 AS last_day FROM incidents
        UNION SELECT 'customer', customer_id, start_date, start_date + 13 FROM incidents)
SELECT r.kind, r.entity_id, start_date, count(paid) AS n_payments, coalesce(sum(tx_amount), 0) AS total_amount,
       count(DISTINCT counterpart) AS n_counterparts
FROM reports r
LEFT JOIN sides s ON s.kind = r.kind AND s.entity_id = r.entity_id AND paid >= start_date AND paid <= last_day
WHERE r.entity_id IS NOT NULL AND start_date IS NOT NULL
GROUP BY ALL
"""

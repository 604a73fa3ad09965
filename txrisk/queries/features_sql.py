"""DuckDB reference SQL for the feature queries, run against the data folder's tables."""

from txrisk.schemas import FEATURES, SCALED_FEATURES

_HISTORY = "SELECT *, 1 AS run_no FROM card_transactions"
_STORED_COLUMNS = f"tx_date, transaction_id, tx_fraud, {', '.join(SCALED_FEATURES)}"
_STORED_COLUMNS_WITH_RUN = (
    f"tx_date, transaction_id, run_no, tx_fraud, {', '.join(SCALED_FEATURES)}"
)


def _features_sql(batches_query: str) -> str:
    """Build SQL that computes transaction features within each batch, partitioned by ``run_no``."""
    return f"""
    SELECT *, tx_amount AS f_tx_amount, tx_time_seconds AS f_tx_time_seconds,
           CASE WHEN customer_id IS NOT NULL THEN avg(tx_amount) OVER customer END AS f_mean_customer_tx_amount,
           CASE WHEN terminal_id IS NOT NULL THEN avg(tx_amount) OVER terminal END AS f_mean_terminal_tx_amount,
           CASE WHEN customer_id IS NOT NULL THEN count(DISTINCT terminal_id) OVER customer END
               AS f_unq_terminals_per_customer,
           tx_amount / nullif(f_mean_customer_tx_amount, 0) AS f_customer_amount_ratio,
           tx_amount / nullif(f_mean_terminal_tx_amount, 0) AS f_terminal_amount_ratio
    FROM ({batches_query})
    WINDOW customer AS (PARTITION BY run_no, customer_id), terminal AS (PARTITION BY run_no, terminal_id)"""


def _usable_rows_sql(batches_query: str) -> str:
    return f"""
    SELECT * FROM ({_features_sql(batches_query)})
    WHERE tx_amount IS NOT NULL AND f_mean_customer_tx_amount != 0 AND f_mean_terminal_tx_amount != 0"""


def _standardised_sql(
    batches_query: str, scaler_window: str = "OVER (PARTITION BY run_no)"
) -> str:
    scaled_exprs = (
        f"coalesce(({raw} - avg({raw}) {scaler_window}) / nullif(stddev_samp({raw}) {scaler_window}, 0), 0) AS {scaled}"
        for raw, scaled in zip(FEATURES, SCALED_FEATURES, strict=True)
    )
    return (
        f"SELECT *, {', '.join(scaled_exprs)} FROM ({_usable_rows_sql(batches_query)})"
    )


USABLE_HISTORY = _usable_rows_sql(_HISTORY)

UNSCALED_FEATURES = f"SELECT tx_date, transaction_id, {', '.join(FEATURES)} FROM ({_features_sql(_HISTORY)})"

POINT_IN_TIME_FEATURES = """
SELECT tx_date, transaction_id, tx_amount AS f_tx_amount, tx_time_seconds AS f_tx_time_seconds,
       CASE WHEN customer_id IS NOT NULL THEN avg(tx_amount) OVER customer END AS f_mean_customer_tx_amount,
       CASE WHEN terminal_id IS NOT NULL THEN avg(tx_amount) OVER terminal END AS f_mean_terminal_tx_amount,
       CASE WHEN customer_id IS NOT NULL THEN count(DISTINCT terminal_id) OVER customer END
           AS f_unq_terminals_per_customer,
       tx_amount / nullif(f_mean_customer_tx_amount, 0) AS f_customer_amount_ratio,
       tx_amount / nullif(f_mean_terminal_tx_amount, 0) AS f_terminal_amount_ratio
FROM card_transactions
WINDOW customer AS (PARTITION BY customer_id ORDER BY tx_date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       terminal AS (PARTITION BY terminal_id ORDER BY tx_date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

# Covers only the backtest's inputs, because its model can't be fitted in SQL.
FEATURES_FROM_PRE_HOLDOUT_LOOKUPS = """
SELECT tx_date, transaction_id, tx_fraud, held_out, tx_amount AS f_tx_amount, tx_time_seconds AS f_tx_time_seconds,
       avg(tx_amount) FILTER (NOT held_out) OVER customer AS f_mean_customer_tx_amount,
       avg(tx_amount) FILTER (NOT held_out) OVER terminal AS f_mean_terminal_tx_amount,
       count(DISTINCT terminal_id) FILTER (NOT held_out) OVER customer AS f_unq_terminals_per_customer,
       tx_amount / nullif(f_mean_customer_tx_amount, 0) AS f_customer_amount_ratio,
       tx_amount / nullif(f_mean_terminal_tx_amount, 0) AS f_terminal_amount_ratio
FROM (SELECT *, tx_date >= max(tx_date) OVER () - 2 AS held_out FROM card_transactions)
WINDOW customer AS (PARTITION BY customer_id), terminal AS (PARTITION BY terminal_id)
QUALIFY customer_id IS NOT NULL AND terminal_id IS NOT NULL
    AND f_customer_amount_ratio IS NOT NULL AND f_terminal_amount_ratio IS NOT NULL
"""

STANDARDISED_FEATURES = f"SELECT {_STORED_COLUMNS} FROM ({_standardised_sql(_HISTORY)})"

FEATURES_WITH_CONSTANT_TERMINAL_COUNT = (
    f"SELECT * REPLACE (0::DOUBLE AS z_terminals) FROM ({STANDARDISED_FEATURES})"
)

_THREE_BATCHES = """
    WITH first_run AS (SELECT *, 1 AS run_no FROM card_transactions WHERE tx_date <= DATE '2024-01-31'),
         first_mark AS (SELECT coalesce(max(tx_date), DATE '0001-01-01') AS mark FROM ({first})),
         second_run AS (SELECT *, 2 AS run_no FROM card_transactions
                        WHERE tx_date > (FROM first_mark) AND tx_date <= DATE '2024-02-26'),
         second_mark AS (SELECT coalesce(max(tx_date), (FROM first_mark)) AS mark FROM ({second}))
    FROM first_run UNION ALL FROM second_run
    UNION ALL SELECT *, 3 FROM card_transactions WHERE tx_date > (FROM second_mark)
""".format(
    first=_usable_rows_sql("FROM first_run"), second=_usable_rows_sql("FROM second_run")
)

FEATURES_BUILT_IN_THREE_RUNS = (
    f"SELECT {_STORED_COLUMNS_WITH_RUN} FROM ({_standardised_sql(_THREE_BATCHES)})"
)

_BUILD_AND_BACKFILL = f"{_HISTORY} UNION ALL SELECT *, 2 FROM card_transactions WHERE tx_date > DATE '2024-02-15'"

FEATURES_AFTER_BACKFILL = f"""
SELECT {_STORED_COLUMNS_WITH_RUN} FROM ({_standardised_sql(_BUILD_AND_BACKFILL)})
QUALIFY run_no = max(run_no) OVER (PARTITION BY tx_date)
"""

_TWO_MONTHS = (
    "SELECT *, if(tx_date < DATE '2024-02-01', 1, 2) AS run_no FROM card_transactions"
)

FEATURES_WITH_PREFITTED_SCALER = f"""
SELECT tx_date, transaction_id, {", ".join(SCALED_FEATURES)}
FROM ({_standardised_sql(_TWO_MONTHS, "FILTER (run_no = 1) OVER ()")}) WHERE run_no = 2
"""

FEATURE_STATISTICS = f"WITH usable AS ({USABLE_HISTORY}) " + " UNION ALL ".join(
    f"""SELECT {feature_no} AS feature_no, count(*) AS n_rows, avg({name}) AS feature_mean,
               if(count(*) = 1, 0, stddev_samp({name})) AS feature_stddev FROM usable"""
    for feature_no, name in enumerate(FEATURES, start=1)
)

UNUSABLE_TRANSACTIONS = f"""
SELECT tx_date, transaction_id, customer_id, terminal_id, tx_amount,
       CASE WHEN customer_id IS NULL THEN 'null_customer' WHEN terminal_id IS NULL THEN 'null_terminal'
            WHEN tx_amount IS NULL THEN 'null_amount' WHEN f_mean_customer_tx_amount = 0 THEN 'zero_customer_mean'
            WHEN f_mean_terminal_tx_amount = 0 THEN 'zero_terminal_mean' END AS reason
FROM ({_features_sql(_HISTORY)}) WHERE reason IS NOT NULL
"""

CUSTOMER_STATISTICS = """
SELECT customer_id, avg(tx_amount) AS f_mean_customer_tx_amount,
       count(DISTINCT terminal_id) AS f_unq_terminals_per_customer
FROM card_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

TERMINAL_STATISTICS = """
SELECT terminal_id, avg(tx_amount) AS f_mean_terminal_tx_amount
FROM card_transactions WHERE terminal_id IS NOT NULL GROUP BY terminal_id
"""

DEDUPLICATED_CUSTOMER_LOOKUP = """
SELECT DISTINCT ON (customer_id) customer_id, f_mean_customer_tx_amount, f_unq_terminals_per_customer
FROM customer_lookup WHERE customer_id IS NOT NULL ORDER BY row_no
"""

DEDUPLICATED_TERMINAL_LOOKUP = """
SELECT DISTINCT ON (terminal_id) terminal_id, f_mean_terminal_tx_amount
FROM terminal_lookup WHERE terminal_id IS NOT NULL ORDER BY row_no
"""

MERGED_LOOKUPS = f"""
WITH stale (kind, entity_id, mean_amount, distinct_terminals) AS (
        SELECT 'customer', * FROM ({DEDUPLICATED_CUSTOMER_LOOKUP})
        UNION ALL SELECT 'terminal', *, NULL FROM ({DEDUPLICATED_TERMINAL_LOOKUP})),
     fresh (kind, entity_id, mean_amount, distinct_terminals) AS (
        SELECT 'customer', * FROM ({CUSTOMER_STATISTICS}) WHERE f_mean_customer_tx_amount IS NOT NULL
        UNION ALL SELECT 'terminal', *, NULL FROM ({TERMINAL_STATISTICS}) WHERE f_mean_terminal_tx_amount IS NOT NULL)
SELECT *, 'updated' AS outcome FROM fresh SEMI JOIN stale USING (kind, entity_id)
UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN stale USING (kind, entity_id)
UNION ALL SELECT *, 'kept' FROM stale ANTI JOIN fresh USING (kind, entity_id)
"""

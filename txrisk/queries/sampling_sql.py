"""DuckDB reference SQL for the non-random splits, run against the data folder's tables."""

TEMPORAL_HOLDOUT_SPLIT = """
SELECT tx_date, transaction_id, tx_fraud, if(tx_date >= max(tx_date) OVER () - 2, 'validation', 'rest') AS split
FROM card_transactions
"""

ROWS_UNSEEN_IN_TRAINING = """
SELECT customer_id, terminal_id, tx_amount, tx_fraud FROM card_transactions
EXCEPT
SELECT customer_id, terminal_id, tx_amount, tx_fraud FROM card_transactions WHERE tx_date < DATE '2024-02-12'
"""

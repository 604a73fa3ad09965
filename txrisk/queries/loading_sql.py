"""DuckDB reference SQL for the loading queries, run against the data folder's tables."""

_FEED_ORDER = ", ".join(
    f"{column} NULLS LAST"
    for column in (
        "tx_datetime",
        "customer_id",
        "terminal_id",
        "tx_amount",
        "received_at",
    )
)
_WATERMARK = "(SELECT coalesce(max(tx_date), DATE '2024-03-13') FROM card_transactions)"

FIRST_TRANSACTIONS = """
SELECT tx_date, * EXCLUDE (tx_date) FROM card_transactions ORDER BY tx_date, transaction_id LIMIT 10
"""

ROWS_PER_DATE = """
SELECT tx_date, count(*) AS n_rows, (SELECT count(*) FROM card_transactions) AS total_rows
FROM card_transactions GROUP BY tx_date
"""

PENDING_LOAD = f"""
SELECT mark, mark + 1 AS start_date, greatest(DATE '2024-03-14' - mark, 0)::INTEGER AS nb_days,
       (SELECT count(*) FROM payment_feed
        WHERE tx_datetime::DATE > mark AND tx_datetime::DATE <= DATE '2024-03-14') AS pending_rows
FROM (SELECT {_WATERMARK} AS mark)
"""

TIME_OFFSETS = """
SELECT *,
       floor((epoch_us(tx_datetime) - epoch_us(TIMESTAMP '2024-03-01')) / 1e6)::BIGINT AS tx_time_seconds,
       floor(tx_time_seconds / 86400)::BIGINT AS tx_time_days,
       tx_datetime::DATE AS tx_date,
       TIMESTAMP '2024-03-01' + to_seconds(tx_time_seconds) AS restored_datetime
FROM payment_feed
"""

NUMBERED_PAYMENTS = f"SELECT row_number() OVER (ORDER BY {_FEED_ORDER}) - 1 AS transaction_id, * FROM payment_feed"

# Covers only the daily load columns that don't depend on random sampling.
LOADED_PAYMENTS = f"""
SELECT row_number() OVER (ORDER BY {_FEED_ORDER}) - 1 AS transaction_id, tx_datetime::DATE AS tx_date, tx_datetime,
       customer_id, terminal_id, tx_amount AS original_amount,
       (epoch_us(tx_datetime) - epoch_us(({_WATERMARK} + 1)::TIMESTAMP)) // 1000000 AS tx_time_seconds,
       tx_datetime::DATE - {_WATERMARK} - 1 AS tx_time_days
FROM payment_feed WHERE tx_datetime::DATE > {_WATERMARK} AND tx_datetime::DATE <= DATE '2024-03-14'
"""

DATES_LOADED_BY_THREE_RUNS = """
WITH feed AS (SELECT tx_datetime::DATE AS tx_date, received_at::DATE AS received FROM payment_feed),
     history AS (SELECT max(tx_date) AS mark FROM card_transactions),
     first_run AS (
        SELECT tx_date, DATE '2024-03-01' AS as_of FROM feed
        WHERE greatest(tx_date, received) <= DATE '2024-03-01'
          AND tx_date > coalesce((SELECT mark FROM history), DATE '2024-02-29')),
     second_run AS (
        SELECT tx_date, DATE '2024-03-02' AS as_of FROM feed
        WHERE greatest(tx_date, received) <= DATE '2024-03-02'
          AND tx_date > coalesce((SELECT max(tx_date) FROM first_run), (SELECT mark FROM history), DATE '2024-03-01')),
     third_run AS (
        SELECT tx_date, DATE '2024-03-14' AS as_of FROM feed
        WHERE greatest(tx_date, received) <= DATE '2024-03-14'
          AND tx_date > coalesce((SELECT max(tx_date) FROM second_run), (SELECT max(tx_date) FROM first_run),
                                 (SELECT mark FROM history), DATE '2024-03-13')),
     stored AS (
        SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY tx_date) - 1 AS transaction_id
        FROM (FROM first_run UNION ALL FROM second_run UNION ALL FROM third_run))
SELECT tx_date, as_of, count(*) AS n_rows, min(transaction_id) AS first_id, max(transaction_id) AS last_id,
       (SELECT count(*) FROM feed WHERE feed.tx_date = stored.tx_date AND received > stored.as_of) AS late_rows
FROM stored GROUP BY tx_date, as_of
"""

WEEK_BEFORE_AND_AFTER_RELOAD = """
SELECT tx_datetime::DATE AS tx_date,
       count(*) FILTER (in_time) AS rows_before, coalesce(sum(tx_amount) FILTER (in_time), 0) AS amount_before,
       count(*) AS rows_after, coalesce(sum(tx_amount), 0) AS amount_after, 0::BIGINT AS stale_features
FROM (SELECT *, received_at::DATE <= DATE '2024-03-07' AS in_time FROM payment_feed)
WHERE tx_date > (SELECT coalesce(max(stored.tx_date), DATE '2024-03-06') FROM card_transactions stored)
  AND tx_date <= DATE '2024-03-07'
GROUP BY tx_date
"""

LATENESS_BY_ARRIVAL = """
SELECT received AS received_date, count(*) AS n_rows,
       count(*) FILTER (paid = received) AS n_on_time,
       count(*) FILTER (paid < received) AS n_late,
       count(*) FILTER (paid > received) AS n_future,
       count(*) FILTER (paid IS NULL) AS n_undated,
       coalesce(sum(tx_amount) FILTER (paid < received), 0) AS late_amount,
       count(DISTINCT paid) FILTER (paid < received) AS late_dates
FROM (SELECT tx_datetime::DATE AS paid, received_at::DATE AS received, tx_amount FROM payment_feed)
GROUP BY received
"""

SELECT date_trunc('hour', transaction_loaded_at) AS hour_start, count(*) AS delivered_rows,
       count(*) - count(DISTINCT (ledger_id, transaction_loaded_at)) AS repeated_rows,
       count(*) - count(transaction_reference) AS null_references,
       count(*) FILTER (synced_at - transaction_loaded_at > INTERVAL 24 HOUR) AS late_rows
FROM ledger_transactions
GROUP BY hour_start

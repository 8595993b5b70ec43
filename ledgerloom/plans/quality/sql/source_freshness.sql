WITH loads (source_name, max_loaded_at) AS (
    SELECT 'ledger_transactions', max(synced_at) FROM ledger_transactions
    UNION ALL SELECT 'exchange_rates', max(synced_at) FROM exchange_rates
    UNION ALL SELECT 'service_transactions', max(transaction_loaded_at) FROM service_transactions
    UNION ALL SELECT 'card_clearings', max(loaded_at) FROM card_clearings
)
SELECT *, floor((epoch_us(TIMESTAMP '2025-07-01') - epoch_us(max_loaded_at)) / 1e6)::BIGINT AS age_seconds,
       CASE WHEN age_seconds <= 86400 THEN 'pass' WHEN age_seconds <= 172800 THEN 'warn' ELSE 'error' END AS status
FROM loads

-- uses: volume_anomalies, duplicate_keys
WITH outcomes (model, column_name, test, failures) AS (
    SELECT 'enriched', 'ledger_id', 'not_null', count(*) - count(ledger_id) FROM latest_versions
    UNION ALL SELECT 'enriched', 'ledger_id', 'unique', count(ledger_id) - count(DISTINCT ledger_id)
              FROM latest_versions
    UNION ALL SELECT 'classified', 'cleared_transaction_id', 'not_null', count(*) - count(ledger_id)
              FROM cleared_versions WHERE transaction_loaded_at > TIMESTAMP '2025-06-28'
    UNION ALL SELECT 'published', 'cleared_transaction_id', 'not_null', count(*) - count(ledger_id)
              FROM cleared_versions
    UNION ALL SELECT 'published', 'txn_ref', 'not_null', count(*) - count(transaction_reference)
              FROM cleared_versions
    UNION ALL SELECT 'service_transactions', 'transaction_id', 'not_null', count(*) - count(transaction_id)
              FROM service_transactions WHERE transaction_loaded_at > TIMESTAMP '2025-06-28'
    UNION ALL SELECT 'service_transactions', 'transaction_id', 'unique', count(*)
              FROM duplicate_keys WHERE check_name = 'service_transaction_id'
    UNION ALL SELECT tested, '', 'volume_anomalies', count(load_day)
              FROM unnest(['enriched', 'classified', 'published', 'service_transactions']) AS models (tested)
              LEFT JOIN volume_anomalies ON model = replace(tested, 'published', 'classified') AND is_anomaly
              GROUP BY tested
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM outcomes

-- uses: declared_test_suite, source_freshness
WITH counted (table_name, column_name, test, failures) AS (
    SELECT * EXCLUDE (status) FROM declared_test_suite WHERE model = 'service_transactions'
    UNION ALL SELECT 'ledger_transactions', 'transaction_reference', 'not_null', count(*) - count(transaction_reference)
              FROM ledger_transactions WHERE transaction_loaded_at > TIMESTAMP '2025-06-28'
    UNION ALL SELECT 'ledger_transactions', 'ledger_id', 'unique', count(*)
              FROM (SELECT 1 FROM ledger_transactions WHERE status = 'CLEARED' GROUP BY ledger_id HAVING count(*) > 1)
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM counted
UNION ALL SELECT 'ledger_transactions', 'legacy_id', 'not_null', NULL, 'error'
UNION ALL SELECT source_name, 'synced_at', 'freshness', NULL, status
          FROM source_freshness WHERE source_name IN ('ledger_transactions', 'exchange_rates')

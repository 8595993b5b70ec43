-- uses: cleared_versions
WITH checked (check_name, key_value) AS (
    SELECT 'service_transaction_id', transaction_id::VARCHAR FROM service_transactions
    UNION ALL SELECT 'clearing_txn_id', txn_id FROM card_clearings
    UNION ALL SELECT 'cleared_txn_ref', transaction_reference FROM cleared_versions
)
SELECT check_name, key_value, count(key_value) AS occurrences FROM checked GROUP BY ALL HAVING occurrences > 1

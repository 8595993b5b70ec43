WITH ledger AS (
    FROM ledger_transactions WHERE transaction_loaded_at > TIMESTAMP '2025-06-28'
), filled (table_name, column_name, recent_rows, filled_rows) AS (
    SELECT 'ledger_transactions', 'transaction_reference', count(*), count(transaction_reference) FROM ledger
    UNION ALL SELECT 'ledger_transactions', 'transaction_id', count(*), count(transaction_id) FROM ledger
    UNION ALL SELECT 'ledger_transactions', 'account_id', count(*), count(account_id) FROM ledger
    UNION ALL SELECT 'ledger_transactions', 'company_id', count(*), count(company_id) FROM ledger
    UNION ALL SELECT 'service_transactions', 'transaction_id', count(*), count(transaction_id)
              FROM service_transactions WHERE transaction_loaded_at > TIMESTAMP '2025-06-28'
)
SELECT table_name, column_name, recent_rows, recent_rows - filled_rows AS null_rows,
       if(null_rows = 0, 'pass', 'fail') AS status
FROM filled

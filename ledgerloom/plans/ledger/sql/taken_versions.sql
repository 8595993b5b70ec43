-- The versions that each of the three default incremental runs takes.
WITH first_run AS (
    SELECT ledger_id, transaction_loaded_at, TIMESTAMP '2025-06-01' AS run_time FROM ledger_transactions
    WHERE synced_at <= run_time
), two_runs AS (
    FROM first_run
    UNION SELECT ledger_id, transaction_loaded_at, TIMESTAMP '2025-06-16' AS run_time FROM ledger_transactions
    WHERE synced_at <= run_time
      AND transaction_loaded_at > (SELECT coalesce(max(transaction_loaded_at), '-infinity') FROM first_run)
)
FROM two_runs
UNION SELECT ledger_id, transaction_loaded_at, TIMESTAMP '2025-07-01' AS run_time FROM ledger_transactions
WHERE synced_at <= run_time
  AND transaction_loaded_at > (SELECT coalesce(max(transaction_loaded_at), '-infinity') FROM two_runs)

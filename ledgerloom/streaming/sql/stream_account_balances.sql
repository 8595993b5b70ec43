-- uses: described_versions
SELECT DISTINCT ON (account_id)
       account_id, ledger_id, value_date_time, new_balance_amount, new_balance_amount < 0 AS is_overdrawn
FROM described_versions
WHERE is_cleared AND account_id IS NOT NULL AND value_date_time IS NOT NULL
ORDER BY value_date_time DESC, ledger_id DESC, transaction_loaded_at DESC

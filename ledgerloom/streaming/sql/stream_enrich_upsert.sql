-- uses: enriched_versions
SELECT ledger_id, transaction_loaded_at, status, amount_amount, service_transaction_type, account_number,
       description, new_balance_amount
FROM enriched_versions
WHERE is_latest

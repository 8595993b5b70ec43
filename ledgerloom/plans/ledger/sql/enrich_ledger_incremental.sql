-- uses: enriched_versions, taken_versions
SELECT DISTINCT ON (ledger_id)
       ledger_id, transaction_loaded_at, status, amount_amount, service_transaction_type, account_number,
       description, new_balance_amount, run_time AS inserted_at
FROM enriched_versions JOIN taken_versions USING (ledger_id, transaction_loaded_at)
ORDER BY transaction_loaded_at DESC

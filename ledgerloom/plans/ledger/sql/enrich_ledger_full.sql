-- uses: latest_versions, enriched_versions
SELECT latest_versions.* EXCLUDE (synced_at), service_transaction_type, account_number, sort_code,
       external_account_number, description, new_balance_amount, TIMESTAMP '2025-07-01' AS inserted_at
FROM latest_versions JOIN enriched_versions USING (ledger_id, transaction_loaded_at)

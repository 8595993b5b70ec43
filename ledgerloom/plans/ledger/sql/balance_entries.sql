-- uses: version_balance_entries, latest_versions
SELECT * EXCLUDE (transaction_loaded_at)
FROM version_balance_entries SEMI JOIN latest_versions USING (ledger_id, transaction_loaded_at)

SELECT DISTINCT ON (ledger_id) *
FROM ledger_transactions
ORDER BY ledger_id, transaction_loaded_at DESC

-- uses: enrich_ledger_full
-- After a backfill nothing tells the table from a full build but the times of insertion.
SELECT ledger_id, transaction_loaded_at, status, amount_amount, service_transaction_type, account_number,
       description, new_balance_amount
FROM enrich_ledger_full

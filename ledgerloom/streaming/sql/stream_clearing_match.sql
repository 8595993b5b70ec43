-- uses: described_versions
SELECT ledger_id, transaction_loaded_at, clearing_id, amount_amount, amt_interchange_val
FROM described_versions JOIN card_clearings ON txn_id = transaction_reference
WHERE is_card_debit
  AND loaded_at BETWEEN transaction_loaded_at - INTERVAL 168 HOUR AND transaction_loaded_at + INTERVAL 168 HOUR

-- uses: described_versions
SELECT v.*, service_transaction_type, account_number, sort_code, external_account_number
FROM described_versions AS v
LEFT JOIN (
    SELECT DISTINCT ON (transaction_id) transaction_id, service_transaction_type FROM service_transactions
    ORDER BY transaction_loaded_at DESC, service_transaction_type NULLS LAST
) USING (transaction_id)
LEFT JOIN accounts USING (account_id)

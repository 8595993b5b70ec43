-- uses: described_cleared, last_clearings
SELECT ledger_id, mer_cntry AS merchant_country, mer_num AS merchant_number, mer_post_code AS merchant_post_code,
       wallet_service_provider, amt_interchange_val
FROM described_cleared
LEFT JOIN (
    SELECT * FROM last_clearings
    WHERE txn_id IN (SELECT transaction_reference FROM described_versions WHERE is_latest AND is_card_debit)
) ON txn_id = transaction_reference

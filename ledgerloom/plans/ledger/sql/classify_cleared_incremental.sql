-- uses: flagged_versions, taken_versions, last_clearings
-- A run classifies just the cleared rows that the enrichment run before it stored: they alone lie above its mark.
WITH runs AS (
    SELECT DISTINCT run_time AS inserted_at FROM taken_versions
), enriched AS (
    SELECT DISTINCT ON (inserted_at, ledger_id) *
    FROM described_versions JOIN taken_versions USING (ledger_id, transaction_loaded_at)
    JOIN runs ON run_time <= inserted_at
    ORDER BY transaction_loaded_at DESC
), eligible AS (
    SELECT DISTINCT inserted_at, transaction_reference, mer_cntry, amt_interchange_val
    FROM enriched JOIN last_clearings ON txn_id = transaction_reference
    WHERE is_card_debit AND (transaction_loaded_at > inserted_at - INTERVAL 7 DAY
                             OR inserted_at = (SELECT min(inserted_at) FROM enriched WHERE is_cleared))
), first_purchases AS (
    SELECT inserted_at, account_id, card_identification, min(booking_date_time) AS card_activation_date
    FROM enriched WHERE is_purchase GROUP BY ALL
), classified AS (
    SELECT ledger_id, max(transaction_loaded_at) AS transaction_loaded_at, max(run_time) AS inserted_at
    FROM enriched WHERE is_cleared GROUP BY ALL
)
SELECT ledger_id::VARCHAR AS cleared_transaction_id, transaction_loaded_at AS loaded_at, amount::DOUBLE AS amount,
       description, direction, plan_name, mer_cntry AS merchant_country, card_activation_date,
       coalesce(if(is_purchase, amt_interchange_val::DOUBLE, NULL), tariff_revenue) AS house_revenue,
       is_turnover, actual_cashback, inserted_at
FROM classified JOIN flagged_versions USING (ledger_id, transaction_loaded_at)
LEFT JOIN eligible USING (inserted_at, transaction_reference)
LEFT JOIN first_purchases USING (inserted_at, account_id, card_identification)

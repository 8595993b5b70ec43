-- uses: latest_versions
WITH models (model, build_order, column_count) AS (
    VALUES ('enriched', 1, 78), ('classified', 2, 125), ('published', 3, 111)
)
SELECT model, build_order, count(ledger_id) AS row_count, column_count, max(transaction_loaded_at) AS max_loaded_at,
       count(ledger_id) - count(transaction_reference) AS null_references
FROM models LEFT JOIN latest_versions ON model = 'enriched' OR status = 'CLEARED' AND issuer = 'HOUSE'
GROUP BY ALL

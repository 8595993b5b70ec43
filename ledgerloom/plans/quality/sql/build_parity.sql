-- uses: classify_cleared_full, classify_cleared_incremental
WITH pairs AS (
    SELECT f.cleared_transaction_id IS NOT NULL AS in_full, i.cleared_transaction_id IS NOT NULL AS in_incremental,
           MAP {
               'loaded_at': f.loaded_at IS NOT DISTINCT FROM i.loaded_at,
               'amount': round(f.amount, 7) IS NOT DISTINCT FROM round(i.amount, 7),
               'description': f.description IS NOT DISTINCT FROM i.description,
               'direction': f.direction IS NOT DISTINCT FROM i.direction,
               'plan_name': f.plan_name IS NOT DISTINCT FROM i.plan_name,
               'merchant_country': f.merchant_country IS NOT DISTINCT FROM i.merchant_country,
               'card_activation_date': f.card_activation_date IS NOT DISTINCT FROM i.card_activation_date,
               'house_revenue': round(f.house_revenue, 7) IS NOT DISTINCT FROM round(i.house_revenue, 7),
               'is_turnover': f.is_turnover IS NOT DISTINCT FROM i.is_turnover,
               'actual_cashback': round(f.actual_cashback, 7) IS NOT DISTINCT FROM round(i.actual_cashback, 7)
           } AS agrees
    FROM classify_cleared_full AS f
    FULL JOIN classify_cleared_incremental AS i ON f.cleared_transaction_id = i.cleared_transaction_id
)
SELECT column_name,
       count(*) FILTER (in_full AND in_incremental AND agrees[column_name]) AS equal_rows,
       count(*) FILTER (in_full AND in_incremental AND NOT agrees[column_name]) AS different_rows,
       count(*) FILTER (NOT in_incremental) AS only_full,
       count(*) FILTER (NOT in_full) AS only_incremental
FROM unnest(['loaded_at', 'amount', 'description', 'direction', 'plan_name', 'merchant_country',
             'card_activation_date', 'house_revenue', 'is_turnover', 'actual_cashback']) AS compared (column_name)
LEFT JOIN pairs ON true
GROUP BY ALL

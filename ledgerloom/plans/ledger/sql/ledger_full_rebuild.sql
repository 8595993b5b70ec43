-- uses: classify_cleared_incremental, classify_cleared_full, flagged_versions
-- Without its later exclusion, the cashback paid on the plan equals the potential cashback.
WITH previous AS (
    SELECT stored.cleared_transaction_id, true AS was,
           if(stored.plan_name = 'Plus_with_cashback', potential_cashback, 0) AS previous_actual_cashback
    FROM classify_cleared_incremental AS stored
    JOIN flagged_versions ON ledger_id::VARCHAR = cleared_transaction_id AND transaction_loaded_at = loaded_at
)
SELECT cleared_transaction_id,
       CASE WHEN was IS NULL THEN 'added' WHEN loaded_at IS NULL THEN 'removed' ELSE 'rebuilt' END AS change,
       previous_actual_cashback, loaded_at, amount, description, direction, plan_name, merchant_country,
       card_activation_date, house_revenue, is_turnover, actual_cashback,
       if(loaded_at IS NULL, NULL, TIMESTAMP '2025-07-02') AS inserted_at
FROM previous FULL JOIN classify_cleared_full USING (cleared_transaction_id)

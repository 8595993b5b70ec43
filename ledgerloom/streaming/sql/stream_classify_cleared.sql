-- uses: flagged_versions
SELECT DISTINCT ON (ledger_id)
       ledger_id, transaction_loaded_at AS loaded_at, amount::DOUBLE AS amount, direction, plan_name,
       transaction_category, is_turnover, actual_cashback
FROM flagged_versions
ORDER BY loaded_at DESC

-- uses: described_cleared
SELECT ledger_id, account_id, lag(ledger_id) OVER history AS previous_ledger_id,
       lag(new_balance_amount) OVER history + amount AS expected_balance, new_balance_amount
FROM described_cleared
WHERE account_id IS NOT NULL AND value_date_time IS NOT NULL AND amount IS NOT NULL
WINDOW history AS (PARTITION BY account_id ORDER BY value_date_time, ledger_id)
QUALIFY expected_balance <> new_balance_amount

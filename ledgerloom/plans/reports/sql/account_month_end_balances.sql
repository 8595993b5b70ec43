-- uses: described_cleared
WITH active AS (
    SELECT account_id, date_trunc('month', value_date_time)::DATE AS active_month, count(*) AS transactions,
           last(new_balance_amount ORDER BY value_date_time, ledger_id) AS closing_balance,
           min(new_balance_amount) AS lowest
    FROM described_cleared WHERE account_id IS NOT NULL AND value_date_time IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT account_id,
           unnest(generate_series(min(active_month), max(active_month), INTERVAL 1 MONTH))::DATE AS balance_month
    FROM active GROUP BY account_id
)
SELECT calendar.account_id, balance_month, if(active_month = balance_month, transactions, 0) AS transaction_count,
       closing_balance, if(active_month = balance_month, lowest, NULL) AS lowest_balance
FROM calendar ASOF JOIN active ON active.account_id = calendar.account_id AND balance_month >= active_month

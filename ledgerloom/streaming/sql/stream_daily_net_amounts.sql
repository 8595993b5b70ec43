-- uses: described_cleared
SELECT value_date_time::DATE AS cleared_day, amount_currency, direction, count(*) AS transaction_count,
       coalesce(sum(amount), 0) AS net_amount
FROM described_cleared
GROUP BY ALL

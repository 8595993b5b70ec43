-- uses: described_cleared
-- The true numbers that the estimates must come close to.
SELECT coalesce(period, 'all') AS period, coalesce(direction, 'all') AS direction, count(*) AS transaction_count,
       count(DISTINCT account_id) AS active_accounts, count(DISTINCT company_id) AS active_companies
FROM (SELECT *, strftime(value_date_time, '%Y-%m') AS period FROM described_cleared WHERE period IS NOT NULL)
GROUP BY CUBE (period, direction)

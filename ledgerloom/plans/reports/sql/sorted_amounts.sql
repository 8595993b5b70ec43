-- uses: described_cleared
-- The lists in which the estimated percentiles must be found.
SELECT transaction_category, amount_currency, list_sort(list(abs(amount_amount))) AS amounts
FROM described_cleared
WHERE amount_amount IS NOT NULL
GROUP BY ALL

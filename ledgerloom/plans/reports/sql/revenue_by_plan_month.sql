-- uses: flagged_cleared, transaction_revenue
SELECT date_trunc('month', value_date_time)::DATE AS cleared_month, plan_name, earned.revenue_category,
       amount_currency, count(*) AS transaction_count, count(DISTINCT company_id) AS company_count,
       coalesce(fsum(house_revenue), 0) AS revenue, coalesce(fsum(actual_cashback), 0) AS cashback_paid
FROM flagged_cleared JOIN transaction_revenue AS earned USING (ledger_id)
GROUP BY ALL

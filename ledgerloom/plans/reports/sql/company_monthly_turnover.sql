-- uses: flagged_cleared, card_takings_flags, online_revenue_flag, invoice_flag
SELECT company_id, date_trunc('month', value_date_time)::DATE AS cleared_month, amount_currency,
       count(*) AS inbound_count,
       coalesce(sum(amount_amount), 0) AS inbound_amount,
       coalesce(sum(amount_amount * is_turnover), 0) AS turnover_amount,
       coalesce(sum(amount_amount * pos), 0) AS card_takings_amount,
       coalesce(sum(amount_amount * valid_psp_revenue_terms), 0) AS online_amount,
       coalesce(sum(amount_amount * invoice), 0) AS invoice_amount
FROM flagged_cleared
JOIN card_takings_flags USING (ledger_id)
JOIN online_revenue_flag USING (ledger_id)
JOIN invoice_flag USING (ledger_id)
WHERE direction = 'Inbound'
GROUP BY ALL

-- uses: flagged_cleared
SELECT (row_number() OVER (ORDER BY sum(abs(amount_amount)) DESC, company_id))::INT AS place, company_id,
       count(*) AS purchase_count, sum(abs(amount_amount)) AS purchase_amount,
       fsum(potential_cashback) AS missed_cashback
FROM flagged_cleared
WHERE company_id IS NOT NULL AND amount_currency = 'GBP' AND potential_cashback > 0
  AND plan_name IS DISTINCT FROM 'Plus_with_cashback'
GROUP BY company_id
QUALIFY place <= 100

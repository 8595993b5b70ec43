-- uses: flagged_cleared, energy_and_software_flags, insurance_flag, telephone_flag
SELECT company_id, coalesce(sum(amount_amount), 0) AS total_spend,
       coalesce(sum(amount_amount * energy), 0) AS energy_spend,
       coalesce(sum(amount_amount * insurance), 0) AS insurance_spend,
       coalesce(sum(amount_amount * telephone), 0) AS telephone_spend,
       coalesce(sum(amount_amount * tax), 0) AS tax_spend,
       coalesce(sum(amount_amount * credit), 0) AS credit_spend,
       list_where(['freeagent', 'quickbooks', 'sage', 'xero'],
                  [sum(freeagent) > 0, sum(quickbooks) > 0, sum(sage) > 0, sum(xero) > 0]) AS software
FROM flagged_cleared
JOIN energy_and_software_flags USING (ledger_id)
JOIN insurance_flag USING (ledger_id)
JOIN telephone_flag USING (ledger_id)
WHERE company_id IS NOT NULL AND credit_debit_indicator = 'DEBIT' AND amount_currency = 'GBP'
  AND direction = 'Outbound'
GROUP BY company_id

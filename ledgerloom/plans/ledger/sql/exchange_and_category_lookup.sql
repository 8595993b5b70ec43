-- uses: flagged_cleared
SELECT ledger_id, instructed_amount_amount::DOUBLE AS src_amount,
       instructed_amount_currency AS src_amount_currency_code, category
FROM flagged_cleared LEFT JOIN exchange_rates USING (exchange_id)

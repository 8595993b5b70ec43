-- uses: described_versions
-- Every cleared version with its category, owner, plan, cashback and turnover flags.
WITH plans AS (
    SELECT ledger_id, transaction_loaded_at, count(*) AS matching_plans,
           first(plan_id ORDER BY plan_start_at DESC, subscription_id DESC) AS plan_id,
           first(plan_name ORDER BY plan_start_at DESC, subscription_id DESC) AS plan_name
    FROM described_versions JOIN company_plans USING (company_id)
    WHERE plan_start_at < value_date_time AND coalesce(plan_end_at > value_date_time, true)
    GROUP BY ALL
), categories AS (
    SELECT transaction_id, min(category_name) AS category FROM transaction_categories GROUP BY ALL
)
SELECT v.*, category, member_id, plan_id, plan_name, coalesce(matching_plans, 0) AS matching_plans,
       lower(description) AS lowered,
       amount_currency = 'GBP' AND txn_type NOT IN ('FEE', 'UNKNOWN', 'ADJUSTMENT') AS screened,
       if(screened AND (lower(category) = 'tax'
                        OR regexp_matches(lowered, ' (hmrc|vat|tax) |revenue and customs')), 1, 0) AS tax,
       if(screened AND (lower(category) = 'loan' OR contains(lowered, 'capital on tap') OR list_bool_or([
           contains(' ' || lowered || ' ', ' ' || word || ' ') AND lowered <> word FOR word IN [
               'interest', 'repayment', 'installment', 'funding circle', 'fc', 'iwoca', 'thincats', 'ratesetter',
               'rate setter', 'kabbage', 'lending', 'loan', 'marketinvoice', 'mi', 'shawbrook', 'aldermore',
               'bibby', 'close brothers', 'factoring', 'leasing']])), 1, 0) AS credit,
       if(screened AND (status_reason = 'NOT_SUFFICIENT_FUNDS' OR new_balance_amount < 0), 1, 0) AS bounced,
       if(screened AND (lower(category) = 'rent' OR regexp_matches(lowered, 'deposit|office')), 1, 0) AS deposit,
       if(screened AND (regexp_matches(lowered, 'internal transfer| house |^house | house$')
                        OR lowered LIKE '%iban%' AND lowered NOT LIKE 'inv% inv%'), 1, 0) AS fin_transfer,
       if(screened AND lowered LIKE '%' || lower(last_name) || '%', 1, 0) AS is_description_include_last_name,
       if(direction = 'Inbound' AND tax + credit + bounced + deposit + fin_transfer
                                    + is_description_include_last_name = 0, 1, 0) AS is_turnover,
       try_cast(regexp_extract(mcc, '^ *([0-9]+) *$', 1) AS INT) AS mcc_number,
       CASE WHEN mcc_number IN (6012, 9311, 9399) AND value_date_time::DATE >= DATE '2023-10-24' THEN 0
            WHEN is_purchase THEN abs(amount_amount)::DOUBLE / 200 ELSE 0 END AS potential_cashback,
       CASE WHEN mcc_number = 6211 AND value_date_time::DATE >= DATE '2025-03-12' THEN 0
            WHEN plan_name = 'Plus_with_cashback' THEN potential_cashback ELSE 0 END AS actual_cashback,
       CASE WHEN is_purchase THEN 'CardInterchange'
            WHEN credit_debit_indicator = 'CREDIT' AND txn_type IN ('CASH_DEPOSIT', 'ADJUSTMENT') THEN 'CashTopUp'
            WHEN txn_type = 'CASH_WITHDRAWAL' THEN 'CashWithdrawal'
            WHEN is_scheme_type OR txn_type IN ('DIRECT_DEBIT', 'DIRECT_DEBIT_REFUND',
                                                'DIRECT_DEBIT_REFUND_REVERSAL') THEN 'BankTransferFee'
       END AS revenue_category,
       CASE WHEN is_purchase THEN amount_amount::DOUBLE * 0.0158
            WHEN local_instrument = 'PAYPOINT' THEN abs(amount_amount)::DOUBLE * 0.03
            WHEN local_instrument IN ('POSTOFFICE', 'POST_OFFICE') AND card_auth_type <> 'CHIP'
                 OR revenue_category = 'CashWithdrawal' THEN 1
            WHEN revenue_category = 'BankTransferFee' THEN 0.2
            WHEN transaction_category = 'Other Cash Top Up'
                THEN if(amount_amount <= 500, 2.5, amount_amount::DOUBLE / 200)
       END AS tariff_revenue
FROM described_versions AS v
LEFT JOIN plans USING (ledger_id, transaction_loaded_at)
LEFT JOIN categories USING (transaction_id)
LEFT JOIN companies USING (company_id)
LEFT JOIN members USING (member_id)
WHERE is_cleared

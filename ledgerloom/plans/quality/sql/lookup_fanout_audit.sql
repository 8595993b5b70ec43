-- uses: cleared_versions
WITH counted (lookup_table, has_key, matches) AS (
    SELECT 'service_transactions', transaction_id IS NOT NULL, count(s.transaction_id)
    FROM cleared_versions LEFT JOIN service_transactions AS s USING (transaction_id) GROUP BY ledger_id, 2
    UNION ALL SELECT 'transaction_categories', transaction_id IS NOT NULL, count(c.transaction_id)
    FROM cleared_versions LEFT JOIN transaction_categories AS c USING (transaction_id) GROUP BY ledger_id, 2
    UNION ALL SELECT 'accounts', account_id IS NOT NULL, count(a.account_id)
    FROM cleared_versions LEFT JOIN accounts AS a USING (account_id) GROUP BY ledger_id, 2
    UNION ALL SELECT 'exchange_rates', exchange_id IS NOT NULL, count(e.exchange_id)
    FROM cleared_versions LEFT JOIN exchange_rates AS e USING (exchange_id) GROUP BY ledger_id, 2
    UNION ALL SELECT 'companies', company_id IS NOT NULL, count(c.company_id)
    FROM cleared_versions LEFT JOIN companies AS c USING (company_id) GROUP BY ledger_id, 2
    UNION ALL SELECT 'card_clearings', transaction_reference IS NOT NULL, count(txn_id)
    FROM cleared_versions LEFT JOIN card_clearings ON txn_id = transaction_reference GROUP BY ledger_id, 2
    UNION ALL SELECT 'company_plans', company_id IS NOT NULL,
           count(*) FILTER (plan_start_at < value_date_time AND coalesce(plan_end_at > value_date_time, true))
    FROM cleared_versions LEFT JOIN company_plans USING (company_id) GROUP BY ledger_id, 2
)
SELECT lookup_table, count(*) FILTER (NOT has_key) AS null_key,
       count(*) FILTER (has_key AND matches = 0) AS unmatched,
       count(*) FILTER (matches = 1) AS matched_once, count(*) FILTER (matches > 1) AS matched_many,
       coalesce(sum(if(matches = 0, 1, matches)), 0)::BIGINT AS joined_rows
FROM unnest(['service_transactions', 'transaction_categories', 'accounts', 'exchange_rates', 'companies',
             'card_clearings', 'company_plans']) AS lookups (lookup_table)
LEFT JOIN counted USING (lookup_table)
GROUP BY ALL

-- uses: spending_texts
-- The example pack.
WITH matches (ledger_id, flag, priority, value) AS (
    SELECT ledger_id, 'payroll', 1, 0 FROM spending_texts WHERE contains(lowered, 'expenses')
    UNION ALL SELECT ledger_id, 'payroll', 2, 1 FROM spending_texts WHERE words && ['salary']
    UNION ALL SELECT ledger_id, 'payroll', 3, 1 FROM spending_texts WHERE words && ['wages']
    UNION ALL SELECT ledger_id, 'travel', 1, 1 FROM spending_texts WHERE mcc = '4111'
    UNION ALL SELECT ledger_id, 'travel', 2, 1 FROM spending_texts WHERE lowered LIKE '%ref:%trip%'
    UNION ALL SELECT ledger_id, 'travel', 3, 1 FROM spending_texts WHERE starts_with(lowered, 'cabs')
    UNION ALL SELECT ledger_id, 'prepayment', 1, 1 FROM spending_texts WHERE contains(lowered, '50%')
)
SELECT DISTINCT ON (ledger_id, flag) * FROM matches ORDER BY priority

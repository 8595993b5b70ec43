-- uses: described_cleared
WITH debits AS (
    SELECT transaction_reference AS txn_ref, count(*) AS n, sum(amount_amount) AS total
    FROM described_cleared WHERE is_card_debit GROUP BY ALL
), records AS (
    SELECT txn_id AS txn_ref, count(*) AS n, sum(amt_interchange_val) AS total FROM card_clearings GROUP BY ALL
)
SELECT txn_ref, coalesce(debits.n, 0) AS ledger_rows, coalesce(records.n, 0) AS clearing_rows,
       coalesce(debits.total, 0) AS ledger_amount, coalesce(records.total, 0) AS interchange_amount,
       CASE WHEN records.n IS NULL THEN 'ledger_only' WHEN debits.n IS NULL THEN 'clearing_only'
            WHEN debits.n = 1 AND records.n = 1 THEN 'matched' ELSE 'multiple' END AS outcome
FROM debits FULL JOIN records USING (txn_ref)
WHERE txn_ref IS NOT NULL

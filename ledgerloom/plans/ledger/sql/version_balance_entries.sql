-- The balance entries of every delivered version.
WITH lists AS (
    SELECT DISTINCT ledger_id, transaction_loaded_at,
           CASE WHEN json_valid(balance) THEN json_extract(balance, '$.balances[*]') END AS entries
    FROM ledger_transactions
), entries AS (
    SELECT ledger_id, transaction_loaded_at, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry
    FROM lists
)
SELECT ledger_id, transaction_loaded_at, place::INT AS position,
       entry ->> '$.type' AS balance_type,
       entry ->> '$.creditDebitIndicator' AS indicator,
       entry ->> '$.amount.currency' AS currency,
       (try_cast(entry ->> '$.amount.amount' AS DECIMAL(38, 7))
        * CASE WHEN indicator = 'DEBIT' THEN -0.01 ELSE 0.01 END)::DECIMAL(38, 9) AS signed_amount
FROM entries

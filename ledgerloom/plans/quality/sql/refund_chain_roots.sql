-- uses: latest_versions
WITH RECURSIVE walks AS (
    SELECT ledger_id, [ledger_id] AS path, reference_transaction_id AS next_id
    FROM latest_versions WHERE reference_transaction_id IS NOT NULL
    UNION ALL
    SELECT walks.ledger_id, list_append(path, parent.ledger_id), parent.reference_transaction_id
    FROM walks JOIN latest_versions AS parent ON parent.ledger_id = next_id
    WHERE NOT list_contains(path, next_id)
)
SELECT DISTINCT ON (ledger_id) ledger_id,
       CASE WHEN next_id IS NULL THEN 'rooted' WHEN list_contains(path, next_id) THEN 'loop'
            ELSE 'dangling' END AS outcome,
       if(outcome = 'loop', NULL, path[-1]) AS root_id,
       if(outcome = 'loop', NULL, len(path) - 1)::INT AS depth
FROM walks
ORDER BY len(path) DESC

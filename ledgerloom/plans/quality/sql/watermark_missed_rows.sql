-- uses: latest_versions, taken_versions
SELECT ledger_id, if(stored_loaded_at IS NULL, 'missing', 'stale') AS problem, transaction_loaded_at, synced_at,
       stored_loaded_at
FROM latest_versions
ANTI JOIN taken_versions USING (ledger_id, transaction_loaded_at)
LEFT JOIN (SELECT ledger_id, max(transaction_loaded_at) AS stored_loaded_at FROM taken_versions GROUP BY ALL)
    USING (ledger_id)

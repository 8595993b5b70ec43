-- uses: described_cleared
SELECT ledger_id, transaction_category FROM described_cleared

-- uses: described_versions
SELECT ledger_id, new_balance_amount FROM described_versions WHERE is_latest

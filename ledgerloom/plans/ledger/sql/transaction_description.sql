-- uses: described_versions
SELECT ledger_id, description FROM described_versions WHERE is_latest

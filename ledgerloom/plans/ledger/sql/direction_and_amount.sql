-- uses: described_cleared
SELECT ledger_id, amount::DOUBLE AS amount, direction, is_contactless FROM described_cleared

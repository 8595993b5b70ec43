-- uses: flagged_cleared
SELECT ledger_id, tax, credit FROM flagged_cleared

-- uses: flagged_cleared
SELECT ledger_id, actual_cashback, potential_cashback FROM flagged_cleared

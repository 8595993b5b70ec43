-- uses: flagged_cleared
SELECT ledger_id, bounced, deposit, fin_transfer, is_turnover FROM flagged_cleared

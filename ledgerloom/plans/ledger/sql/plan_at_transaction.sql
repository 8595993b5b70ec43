-- uses: flagged_cleared
SELECT ledger_id, plan_id, plan_name, matching_plans FROM flagged_cleared

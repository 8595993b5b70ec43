-- uses: flagged_cleared
SELECT ledger_id, member_id, is_description_include_last_name FROM flagged_cleared

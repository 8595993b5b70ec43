-- uses: described_cleared
-- A text's words are its pieces between spaces, provided that it has a space at all.
SELECT ledger_id, mcc, direction = 'Outbound' AS is_outbound, lower(description) AS lowered,
       if(contains(lowered, ' '), string_split(lowered, ' '), []) AS words
FROM described_cleared

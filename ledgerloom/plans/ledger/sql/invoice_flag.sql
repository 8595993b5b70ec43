-- uses: flagged_cleared
SELECT ledger_id,
       if(direction = 'Inbound' AND (category ILIKE '%invoice%' OR description NOT LIKE '%SUMUP%' AND (
           regexp_matches(lowered, '^inv- | inv-| limit|remitt?ance')
           OR contains(lowered, ' ')
              AND string_split(lowered, ' ') && ['inv', 'invoice', 'lim', 'ltd', 'llp', 'limited'])),
          1, 0) AS invoice
FROM flagged_cleared

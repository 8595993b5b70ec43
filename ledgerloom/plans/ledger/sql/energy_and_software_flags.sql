-- uses: spending_texts
SELECT ledger_id,
       if(mcc = '4900' OR is_outbound AND (words && ['gas', 'energy', 'power', 'e.org']
          OR regexp_matches(lowered, 'ecotricity|electric|first utility|energia')), 1, 0) AS energy,
       if(contains(lowered, 'xero'), 1, 0) AS xero,
       if(contains(lowered, ' sage '), 1, 0) AS sage,
       if(regexp_matches(lowered, 'quickbooks|intuit'), 1, 0) AS quickbooks,
       if(contains(lowered, 'freeagent'), 1, 0) AS freeagent
FROM spending_texts

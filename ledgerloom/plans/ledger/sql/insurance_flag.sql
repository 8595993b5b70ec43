-- uses: spending_texts
SELECT ledger_id,
       if(mcc IN ('2310', '5960', '6300', '6310') OR is_outbound AND (words && ['rac', 'ins']
          OR regexp_matches(lowered,
              'insuran|insure|premium|simply ?business|cover|hastings direct|direct line|protect|aviva|rcib|'
              || 'esure|dl for business|swinton|ageas|underw|assured|hiscox|axa|legal & gen|vitality')),
          1, 0) AS insurance
FROM spending_texts

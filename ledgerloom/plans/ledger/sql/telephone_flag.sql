-- uses: spending_texts
SELECT ledger_id,
       if(mcc IN ('4811', '4812', '4813', '4815', '4817', '4818', '4819', '4821', '1502', '1503', '1504', '2385',
                  '2386', '2387', '2388', '2481', '2501', '2502', '2503')
          OR is_outbound AND (words && ['ee', 'mobile', 'bt'] OR regexp_matches(lowered,
              'internet|o2|giffgaff|vodafone|voxi|virgin mobile|voipfone|virgin media|buzz connect|vonage|'
              || 'plusnet|xln|talktalk|ephonica|rebtel|orange|h3g')), 1, 0) AS telephone
FROM spending_texts

-- uses: described_cleared
WITH heads AS (
    SELECT *, if(direction = 'Inbound', lower(regexp_extract(description, '(?s)^(.*?)ref', 1)), '') AS head
    FROM described_cleared
), payers AS (
    SELECT *, if(contains(head, 'stripe'), 1, 0) AS pos1,
           if(regexp_matches(head, 'worldpay|first ?data|paymentsense|izettle|cardnet|bcard|fdms|elavon|sumup|'
                                   || 'square| mv |^mv | mv$'), 1, 0) AS pos2
    FROM heads
)
SELECT ledger_id,
       if(is_receipt_type AND regexp_matches(lower(description),
          '(?s)worldpay|paymentsense|izettle|cardnet|bcard|mv|fdms|elavon|sumup|stripe|square|first.*data'),
          1, 0) AS is_pos,
       if(direction = 'Inbound' AND regexp_matches(description, 'FDMS|(?i:elavon|worldpay|(^| )fdms )'),
          1, 0) AS mca,
       pos1 | pos2 AS pos, pos1, pos2
FROM payers

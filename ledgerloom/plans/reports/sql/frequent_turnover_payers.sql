-- uses: flagged_cleared
SELECT lower(trim(debtor_name, ' ')) AS payer, count(*) AS estimated_count,
       (sum(count(*)) OVER ())::BIGINT AS total_count
FROM flagged_cleared
WHERE is_turnover = 1 AND payer <> ''
GROUP BY payer
QUALIFY estimated_count >= 0.002 * total_count

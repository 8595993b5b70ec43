WITH valid AS (
    FROM company_plans WHERE plan_start_at < coalesce(plan_end_at, 'infinity')
), reach AS (
    SELECT *, max(coalesce(plan_end_at, 'infinity')) OVER (
        PARTITION BY company_id ORDER BY plan_start_at, subscription_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM valid
)
SELECT subscription_id, company_id, if(covered > plan_start_at, 'overlap', 'gap') AS issue,
       nullif(covered, 'infinity') AS covered_until
FROM reach WHERE covered <> plan_start_at
UNION ALL
SELECT subscription_id, company_id, 'invalid', NULL FROM company_plans ANTI JOIN valid USING (subscription_id)

-- uses: cleared_versions
WITH loads (model, load_day) AS (
    SELECT 'enriched', transaction_loaded_at::DATE FROM latest_versions
    UNION ALL SELECT 'classified', transaction_loaded_at::DATE FROM cleared_versions
    UNION ALL SELECT 'service_transactions', transaction_loaded_at::DATE FROM service_transactions
), calendar AS (
    SELECT model, unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day
    FROM loads GROUP BY model
), volumes AS (
    SELECT model, load_day, count(loads.model) AS row_count
    FROM calendar LEFT JOIN loads USING (model, load_day) GROUP BY ALL
), baselines AS (
    SELECT *, if(count(*) OVER earlier >= 7, avg(row_count) OVER earlier, NULL) AS baseline_mean,
           if(count(*) OVER earlier >= 7, stddev_samp(row_count) OVER earlier, NULL) AS baseline_stddev
    FROM volumes
    WINDOW earlier AS (PARTITION BY model ORDER BY load_day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT *, (row_count - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
       coalesce(round(abs(z_score), 9) > 3, false) AS is_anomaly
FROM baselines

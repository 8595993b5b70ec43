-- uses: cleared_versions
-- What the monthly partitions must hold, however many files each has.
SELECT date_trunc('month', booking_date_time)::DATE AS booking_month, count(*) AS row_count,
       min(booking_date_time) AS first_booked_at, max(booking_date_time) AS last_booked_at,
       count(DISTINCT account_id) AS account_count
FROM cleared_versions
GROUP BY ALL

-- uses: latest_versions, card_records
WITH cards AS (
    SELECT actual_card_activation_date AS activated, min(booking_date_time) AS first_use,
           first_use::DATE - activated::DATE AS lag_days
    FROM card_records
    LEFT JOIN (FROM latest_versions WHERE txn_type = 'CARD_TRANSACTION' AND credit_debit_indicator = 'DEBIT')
        USING (account_id, card_serial_no)
    GROUP BY account_id, card_serial_no, activated
)
SELECT date_trunc('month', activated)::DATE AS activation_month, count(*) AS card_count,
       count(first_use) AS used_cards, count(*) FILTER (lag_days < 0) AS used_early,
       count(*) FILTER (lag_days BETWEEN 0 AND 30) AS used_in_30_days, median(lag_days) AS median_lag_days
FROM cards
GROUP BY ALL

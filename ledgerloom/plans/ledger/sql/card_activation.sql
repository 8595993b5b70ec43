-- uses: cleared_versions, card_records
SELECT ledger_id,
       (SELECT min(p.booking_date_time) FROM latest_versions AS p
        WHERE p.account_id = t.account_id AND p.card_identification = t.card_identification
          AND p.txn_type = 'CARD_TRANSACTION' AND p.credit_debit_indicator = 'DEBIT') AS card_activation_date,
       actual_card_activation_date, card_status
FROM cleared_versions AS t LEFT JOIN card_records USING (account_id, card_serial_no)

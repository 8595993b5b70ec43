-- uses: flagged_cleared, enrich_ledger_full, exchange_and_category_lookup, card_network_lookup, card_activation
-- uses: transaction_revenue, card_takings_flags, invoice_flag, online_revenue_flag, energy_and_software_flags
-- uses: insurance_flag, telephone_flag
SELECT ledger_id::VARCHAR AS cleared_transaction_id, transaction_reference AS txn_ref,
       creation_datetime AS created_at, updation_datetime AS updated_at, card_auth_type AS acceptance_method,
       account_id, company_id, plan_id, plan_name, amount::DOUBLE AS amount,
       amount_currency AS amount_currency_code, NULL::VARCHAR AS authorization_code,
       account_number AS bank_account_number, NULL::VARCHAR AS bank_reference, sort_code AS bank_sort_code,
       merchant_name AS card_acceptor, NULL::VARCHAR AS card_form_factor, card_identification AS card_pan,
       card_serial_no AS card_serial_number, value_date_time AS cleared_at, is_contactless, description,
       external_account_number, txn_type AS external_txn_type, NULL::VARCHAR AS gl_items_json,
       booking_date_time AS local_at, mcc AS merchant_category_code, merchant_country, merchant_number,
       merchant_post_code, new_balance_amount, '' AS notification_reference, creditor_name AS payee_name,
       debtor_name AS payer_name, transaction_information AS payment_reference, local_instrument AS scheme_code,
       src_amount, src_amount_currency_code, booking_date_time AS transaction_at, txn_type AS transaction_type,
       card_activation_date, actual_card_activation_date, card_status, category, wallet_service_provider,
       transaction_loaded_at AS loaded_at, issuer, updated_by_id, updated_by_type,
       creditor_account_identification, creditor_name, debtor_name, debtor_account_identification,
       balance_transaction_id, reference_transaction_id, amount_lc_currency, amount_lc_amount, status_reason,
       other_account_id, other_account_type, wallet_account_id, other_wallet_account_id, exchange_id,
       debtor_account_id, creditor_account_id, external_transaction_tracking_id, transaction_id,
       transaction_link_id, status, migration_date_time, merchant_identifier, additional_data,
       creditor_agent_identification, creditor_agent_scheme_name, creditor_scheme_name,
       debtor_agent_identification, debtor_scheme_name, fee_amount_amount, fee_amount_currency,
       instrument_sub_type, modification_completed_on, original_transaction_reference, txn_alert_seq_number,
       credit_debit_indicator, approval_info, initiation_info, balance, balance_changed_on, direction, tax,
       credit, bounced, deposit, fin_transfer, is_description_include_last_name, is_pos, transaction_category,
       house_revenue::DOUBLE AS house_revenue, revenue_category, is_turnover, xero, sage, quickbooks, freeagent,
       mca, invoice, pos, pos1, pos2, energy, insurance, telephone, valid_psp_revenue_terms,
       actual_cashback::DOUBLE AS actual_cashback, potential_cashback::DOUBLE AS potential_cashback,
       inserted_at, service_transaction_type, card_id, issuer_institution, merchant_location,
       reservation_balance, house_fee_amount_amount, house_fee_amount_currency, house_fee_external_tracking_id,
       event_json
FROM (SELECT * EXCLUDE (category, revenue_category) FROM flagged_cleared)
JOIN (
    SELECT ledger_id, service_transaction_type, account_number, sort_code, external_account_number, inserted_at
    FROM enrich_ledger_full
) USING (ledger_id)
JOIN exchange_and_category_lookup USING (ledger_id)
JOIN card_network_lookup USING (ledger_id)
JOIN card_activation USING (ledger_id)
JOIN transaction_revenue USING (ledger_id)
JOIN card_takings_flags USING (ledger_id)
JOIN invoice_flag USING (ledger_id)
JOIN online_revenue_flag USING (ledger_id)
JOIN energy_and_software_flags USING (ledger_id)
JOIN insurance_flag USING (ledger_id)
JOIN telephone_flag USING (ledger_id)

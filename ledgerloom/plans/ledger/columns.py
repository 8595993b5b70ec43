"""Column definitions for the ledger tables. Downstream consumers depend on these."""

# Columns that the predefined queries select from the persisted tables.
MAIN_ENRICHED_COLUMNS = (
    "ledger_id",
    "transaction_loaded_at",
    "status",
    "amount_amount",
    "service_transaction_type",
    "account_number",
    "description",
    "new_balance_amount",
)
MAIN_CLASSIFIED_COLUMNS = (
    "cleared_transaction_id",
    "loaded_at",
    "amount",
    "description",
    "direction",
    "plan_name",
    "merchant_country",
    "card_activation_date",
    "house_revenue",
    "is_turnover",
    "actual_cashback",
    "inserted_at",
)

# Low-cardinality string columns in the ledger.
CODE_COLUMNS = (
    "issuer",
    "issuer_institution",
    "status",
    "status_reason",
    "updated_by_type",
    "amount_currency",
    "amount_lc_currency",
    "fee_amount_currency",
    "house_fee_amount_currency",
    "other_account_type",
    "txn_type",
    "credit_debit_indicator",
    "local_instrument",
    "instrument_sub_type",
    "creditor_scheme_name",
    "creditor_agent_scheme_name",
    "debtor_scheme_name",
    "debtor_agent_scheme_name",
    "card_auth_type",
    "mcc",
)

# Select expressions for the classified table, in column order. "x AS y" aliases x to y. The constant
# columns are no longer populated, but legacy reports still read them.
CLASSIFIED_EXPRS = (
    "string(ledger_id) AS cleared_transaction_id",
    "transaction_reference AS txn_ref",
    "creation_datetime AS created_at",
    "updation_datetime AS updated_at",
    "card_auth_type AS acceptance_method",
    "account_id",
    "company_id",
    "plan_id",
    "plan_name",
    "double(amount) AS amount",
    "amount_currency AS amount_currency_code",
    "string(NULL) AS authorization_code",
    "account_number AS bank_account_number",
    "string(NULL) AS bank_reference",
    "sort_code AS bank_sort_code",
    "merchant_name AS card_acceptor",
    "string(NULL) AS card_form_factor",
    "card_identification AS card_pan",
    "card_serial_no AS card_serial_number",
    "value_date_time AS cleared_at",
    "is_contactless",
    "description",
    "external_account_number",
    "txn_type AS external_txn_type",
    "string(NULL) AS gl_items_json",
    "booking_date_time AS local_at",
    "mcc AS merchant_category_code",
    "merchant_country",
    "merchant_number",
    "merchant_post_code",
    "new_balance_amount",
    "'' AS notification_reference",
    "creditor_name AS payee_name",
    "debtor_name AS payer_name",
    "transaction_information AS payment_reference",
    "local_instrument AS scheme_code",
    "src_amount",
    "src_amount_currency_code",
    "booking_date_time AS transaction_at",
    "txn_type AS transaction_type",
    "card_activation_date",
    "actual_card_activation_date",
    "card_status",
    "category",
    "wallet_service_provider",
    "transaction_loaded_at AS loaded_at",
    "issuer",
    "updated_by_id",
    "updated_by_type",
    "creditor_account_identification",
    "creditor_name",
    "debtor_name",
    "debtor_account_identification",
    "balance_transaction_id",
    "reference_transaction_id",
    "amount_lc_currency",
    "amount_lc_amount",
    "status_reason",
    "other_account_id",
    "other_account_type",
    "wallet_account_id",
    "other_wallet_account_id",
    "exchange_id",
    "debtor_account_id",
    "creditor_account_id",
    "external_transaction_tracking_id",
    "transaction_id",
    "transaction_link_id",
    "status",
    "migration_date_time",
    "merchant_identifier",
    "additional_data",
    "creditor_agent_identification",
    "creditor_agent_scheme_name",
    "creditor_scheme_name",
    "debtor_agent_identification",
    "debtor_scheme_name",
    "fee_amount_amount",
    "fee_amount_currency",
    "instrument_sub_type",
    "modification_completed_on",
    "original_transaction_reference",
    "txn_alert_seq_number",
    "credit_debit_indicator",
    "approval_info",
    "initiation_info",
    "balance",
    "balance_changed_on",
    "direction",
    "tax",
    "credit",
    "bounced",
    "deposit",
    "fin_transfer",
    "is_description_include_last_name",
    "is_pos",
    "transaction_category",
    "double(house_revenue) AS house_revenue",
    "revenue_category",
    "is_turnover",
    "xero",
    "sage",
    "quickbooks",
    "freeagent",
    "mca",
    "invoice",
    "pos",
    "pos1",
    "pos2",
    "energy",
    "insurance",
    "telephone",
    "valid_psp_revenue_terms",
    "double(actual_cashback) AS actual_cashback",
    "double(potential_cashback) AS potential_cashback",
    "inserted_at",
    "service_transaction_type",
    "card_id",
    "issuer_institution",
    "merchant_location",
    "reservation_balance",
    "house_fee_amount_amount",
    "house_fee_amount_currency",
    "house_fee_external_tracking_id",
    "event_json",
)

# Classified columns excluded from the published table.
UNPUBLISHED_COLUMNS = (
    "bank_account_number",
    "bank_reference",
    "bank_sort_code",
    "gl_items_json",
    "xero",
    "sage",
    "quickbooks",
    "freeagent",
    "mca",
    "invoice",
    "energy",
    "insurance",
    "telephone",
    "valid_psp_revenue_terms",
)

"""Declared schemas of the source tables. All timestamps are UTC, stored without a time zone."""

_ID = "bigint"
_TEXT = "string"
_TIME = "timestamp_ntz"
_MONEY = "decimal(18,2)"

# One row per ingested version of a transaction.
LEDGER = {
    "ledger_id": _ID,
    "issuer": _TEXT,
    "updated_by_id": _ID,
    "updated_by_type": _TEXT,
    "account_id": _ID,
    "booking_date_time": _TIME,
    "creditor_account_identification": _TEXT,
    "creditor_name": _TEXT,
    "debtor_account_identification": _TEXT,
    "debtor_name": _TEXT,
    "local_instrument": _TEXT,
    "mcc": _TEXT,
    "transaction_reference": _TEXT,
    "value_date_time": _TIME,
    "balance_transaction_id": _ID,
    "reference_transaction_id": _ID,
    "amount_currency": _TEXT,
    "amount_amount": _MONEY,
    "amount_lc_currency": _TEXT,
    "amount_lc_amount": _MONEY,
    "creation_datetime": _TIME,
    "txn_type": _TEXT,
    "status_reason": _TEXT,
    "card_auth_type": _TEXT,
    "other_account_id": _ID,
    "other_account_type": _TEXT,
    "wallet_account_id": _ID,
    "other_wallet_account_id": _ID,
    "exchange_id": _ID,
    "debtor_account_id": _ID,
    "creditor_account_id": _ID,
    "external_transaction_tracking_id": _TEXT,
    "transaction_id": _ID,
    "updation_datetime": _TIME,
    "transaction_link_id": _ID,
    "credit_debit_indicator": _TEXT,
    "transaction_information": _TEXT,
    "status": _TEXT,
    "migration_date_time": _TIME,
    "additional_data": _TEXT,
    "card_identification": _TEXT,
    "card_serial_no": _TEXT,
    "creditor_agent_identification": _TEXT,
    "creditor_agent_scheme_name": _TEXT,
    "creditor_scheme_name": _TEXT,
    "debtor_agent_identification": _TEXT,
    "debtor_scheme_name": _TEXT,
    "fee_amount_amount": _MONEY,
    "fee_amount_currency": _TEXT,
    "instrument_sub_type": _TEXT,
    "merchant_name": _TEXT,
    "modification_completed_on": _TIME,
    "original_transaction_reference": _TEXT,
    "txn_alert_seq_number": "int",
    "card_int_no": _TEXT,
    "event_json": _TEXT,
    "transaction_loaded_at": _TIME,
    "balance": _TEXT,
    "balance_changed_on": _TIME,
    "card_id": _ID,
    "company_id": _ID,
    "debtor_agent_scheme_name": _TEXT,
    "issuer_institution": _TEXT,
    "merchant_location": _TEXT,
    "merchant_identifier": _TEXT,
    "reservation_balance": _MONEY,
    "approval_info": _TEXT,
    "initiation_info": _TEXT,
    "house_fee_amount_amount": _MONEY,
    "house_fee_amount_currency": _TEXT,
    "house_fee_external_tracking_id": _TEXT,
    "synced_at": _TIME,
}

TABLE_SCHEMAS = {
    "ledger_transactions": LEDGER,
    "service_transactions": {
        "transaction_id": _ID,
        "service_transaction_type": _TEXT,
        "transaction_loaded_at": _TIME,
    },
    "transaction_categories": {"transaction_id": _ID, "category_name": _TEXT},
    "card_clearings": {
        "clearing_id": _ID,
        "txn_id": _TEXT,
        "wallet_service_provider": _TEXT,
        "amt_interchange_val": "decimal(18,4)",
        "mer_name": _TEXT,
        "mer_cat": _TEXT,
        "mer_cntry": _TEXT,
        "mer_num": _TEXT,
        "mer_post_code": _TEXT,
        "loaded_at": _TIME,
    },
    "exchange_rates": {
        "exchange_id": _ID,
        "instructed_amount_amount": _MONEY,
        "instructed_amount_currency": _TEXT,
        "synced_at": _TIME,
    },
    "accounts": {
        "account_id": _ID,
        "account_number": _TEXT,
        "sort_code": _TEXT,
        "external_account_number": _TEXT,
        "cards": "array<struct<serial_number:string,card_status:string,card_activation_date:timestamp_ntz>>",
    },
    "companies": {"company_id": _ID, "member_id": _ID},
    "members": {"member_id": _ID, "last_name": _TEXT},
    "company_plans": {
        "subscription_id": _ID,
        "company_id": _ID,
        "plan_id": _ID,
        "plan_name": _TEXT,
        "plan_start_at": _TIME,
        "plan_end_at": _TIME,
    },
    "warehouse_tables": {
        "table_id": _ID,
        "database_name": _TEXT,
        "schema_name": _TEXT,
        "table_name": _TEXT,
        "ddl": _TEXT,
        "info_columns": "array<struct<ordinal_position:int,column_name:string,data_type:string>>",
        "tag_refs": "array<struct<column_name:string,tag_name:string,tag_value:string>>",
    },
    "sheet_rows": {
        "row_id": _ID,
        "sheet": _TEXT,
        "database_name": _TEXT,
        "schema_name": _TEXT,
        "table_name": _TEXT,
        "clustered_by_column": _TEXT,
        "partition_by_column": _TEXT,
    },
    "project_files": {"file_path": _TEXT, "file_text": _TEXT},
}


def get_schema_ddl(table: str) -> str:
    """Return a source table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )

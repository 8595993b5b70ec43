-- uses: version_balance_entries
-- Every delivered version once, with all that follows from the row alone.
WITH balances AS (
    SELECT DISTINCT ON (ledger_id, transaction_loaded_at) ledger_id, transaction_loaded_at, signed_amount
    FROM version_balance_entries
    WHERE balance_type = 'InterimCleared'
    ORDER BY position
), versions AS (
    SELECT DISTINCT *, credit_debit_indicator AS side, transaction_information AS info,
           CASE WHEN side = 'DEBIT' THEN creditor_name ELSE debtor_name END AS party,
           CASE WHEN party IS NULL THEN 'ref:' || info ELSE concat_ws(' ref: ', party, info) END AS party_text
    FROM ledger_transactions
)
SELECT versions.* EXCLUDE (side, info, party, party_text),
       transaction_loaded_at = max(transaction_loaded_at) OVER (PARTITION BY ledger_id) AS is_latest,
       status = 'CLEARED' AND issuer = 'HOUSE' AS is_cleared,
       txn_type = 'CARD_TRANSACTION' AND side = 'DEBIT' AS is_purchase,
       txn_type IN ('CARD_TRANSACTION', 'CARD_TRANSACTION_REFUND', 'CARD_TRANSACTION_REFUND_REVERSAL')
           AND side = 'DEBIT' AND amount_amount > 0 AS is_card_debit,
       coalesce(signed_amount, 0) AS new_balance_amount,
       amount_amount * CASE WHEN side = 'DEBIT' THEN -1 ELSE 1 END AS amount,
       coalesce(card_auth_type LIKE 'CONTACTLESS%', false)::INT AS is_contactless,
       txn_type IN ('ACQUIRER_SETTLEMENT', 'DOMESTIC_TRANSFER', 'CARD_TO_CARD_TRANSFER',
                    'INTERNAL_BOOK_TRANSFER', 'CROSSBORDER_TRANSFER', 'CASH_DEPOSIT') AS is_receipt_type,
       CASE WHEN is_receipt_type AND side = 'CREDIT' THEN 'Inbound'
            WHEN txn_type IN ('OWN_ACCOUNT_TRANSFER', 'INTERNAL_BOOK_TRANSFER', 'FX_TRANSFER') THEN 'Internal'
            ELSE 'Outbound' END AS direction,
       CASE
           WHEN txn_type IN ('DOMESTIC_TRANSFER', 'OWN_ACCOUNT_TRANSFER', 'DIRECT_DEBIT', 'CROSSBORDER_TRANSFER')
               THEN if(side IN ('DEBIT', 'CREDIT'), party_text, NULL)
           WHEN txn_type = 'REWARD' THEN if(side = 'CREDIT', party_text, NULL)
           WHEN txn_type = 'ACQUIRER_SETTLEMENT' THEN if(side = 'CREDIT' AND party IS NULL, party_text, NULL)
           WHEN txn_type = 'DOMESTIC_TRANSFER_REFUND'
               THEN coalesce(if(side = 'CREDIT', party_text, NULL), 'Faster payment refund')
           WHEN txn_type = 'INTERNAL_BOOK_TRANSFER' THEN CASE
               WHEN side = 'DEBIT' AND contains(info, 'house fees') THEN info
               WHEN side = 'CREDIT' OR side = 'DEBIT' AND info IS NOT NULL THEN party_text END
           WHEN txn_type = 'FEE' THEN 'Fees: Bank transfer AND Direct Debit for last month (20p per transaction)'
           WHEN txn_type = 'ADJUSTMENT' THEN CASE info = 'MIGRATION_CHAPS_HELD_ADJUSTMENT'
               WHEN true THEN MAP {'DEBIT': 'CHAPS payment held', 'CREDIT': 'CHAPS payment released'}[side]
               WHEN false THEN MAP {'DEBIT': 'House debit', 'CREDIT': 'House credit'}[side] END
           WHEN txn_type IN ('CASH_WITHDRAWAL_REVERSAL', 'CARD_TRANSACTION_REVERSAL', 'CARD_TRANSACTION_REFUND')
                OR txn_type = 'CARD_TRANSACTION_CHARGE' AND side = 'DEBIT'
               THEN if(info IS NULL, merchant_name, concat(merchant_name, ' ref: ', info))
           WHEN txn_type = 'CASH_DEPOSIT' AND side = 'CREDIT' THEN array_to_string(
               [upper(word[1]) || lower(word[2:])
                FOR word IN regexp_extract_all(replace(local_instrument, '_', ' '), '[\pL\pN]+|.')], '')
           WHEN txn_type IN ('INTEREST', 'INTEREST_REVERSAL') THEN info
           WHEN txn_type IN ('DOMESTIC_TRANSFER_REVERSAL', 'DIRECT_DEBIT_REFUND', 'DIRECT_DEBIT_REFUND_REVERSAL',
                             'CARD_TO_CARD_TRANSFER', 'CARD_TRANSACTION', 'CARD_TRANSACTION_REFUND_REVERSAL',
                             'CASH_DEPOSIT_REVERSAL', 'CASH_WITHDRAWAL', 'CASH_ADVANCE', 'DIRECT_DEBIT_REVERSAL',
                             'BRANCH_DEPOSIT', 'BRANCH_WITHDRAWAL', 'CHEQUE_DEPOSIT', 'CHEQUE_REVERSAL',
                             'SEPA_DIRECT_DEBIT', 'SEPA_TRANSFER', 'CROSSBORDER_DIRECT_DEBIT', 'FEE_REVERSAL')
               THEN merchant_name
       END AS description,
       txn_type IN ('DOMESTIC_TRANSFER', 'CARD_TO_CARD_TRANSFER', 'ACQUIRER_SETTLEMENT') AS is_scheme_type,
       coalesce(CASE
           WHEN side = 'DEBIT' THEN if(is_scheme_type, 'Faster Payment (OUT)', MAP {
               'CARD_TRANSACTION': 'Card Purchase', 'DIRECT_DEBIT': 'Direct Debit (OUT)',
               'CASH_WITHDRAWAL': 'Cash Withdrawal'}[txn_type])
           WHEN side = 'CREDIT' AND is_scheme_type THEN coalesce(
               if(lower(local_instrument) = 'uk.obie.fps', 'Faster Payment (IN)', NULL),
               MAP {'UK.OBIE.BACS': 'BACS (IN)', 'UK.OBIE.CHAPS': 'CHAPS (IN)'}[local_instrument],
               'OTHER FasterPayment In')
           WHEN side = 'CREDIT' AND txn_type IN ('ADJUSTMENT', 'CASH_DEPOSIT') THEN if(
               local_instrument IN ('PAYPOINT', 'LEDGER')
               OR local_instrument IN ('POSTOFFICE', 'POST_OFFICE') AND coalesce(card_auth_type, '') <> 'CHIP',
               local_instrument, 'Other Cash Top Up')
       END, 'Other') AS transaction_category
FROM versions LEFT JOIN balances USING (ledger_id, transaction_loaded_at)

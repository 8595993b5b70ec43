"""Token features for the classifiers. Use the same functions for training and inference."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.operators.classifier import words


def transaction_tokens() -> Column:
    """Build tokens from the counterparty name, payment reference, transaction codes and amount magnitude."""
    counterparty = "concat_ws(' ', merchant_name, IF(credit_debit_indicator = 'CREDIT', debtor_name, creditor_name))"
    categorical_features = {
        "kind": "txn_type, credit_debit_indicator",
        "mcc": "mcc",
        "magnitude": "floor(log2(1 + abs(amount_amount)))",
    }
    categorical_sql = ", ".join(
        f"concat_ws(':', '{name}', {exprs})"
        for name, exprs in categorical_features.items()
    )
    return F.expr(
        f"concat({words(counterparty, 'party')}, {words('transaction_information', 'ref')}, array({categorical_sql}))"
    )


def column_tokens() -> Column:
    """Build tokens from a column's name, comment and data type. Tags are excluded to avoid label leakage.

    The last word of a name usually indicates what the column holds, so it is also a separate feature.
    """
    token_exprs = (
        words("column_name", "name"),
        words("substring_index(column_name, '_', -1)", "ending"),
        words("data_type", "type"),
        words("description", "comment"),
    )
    return F.expr(f"concat({', '.join(token_exprs)})")

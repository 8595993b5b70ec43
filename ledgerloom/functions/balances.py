"""Parse account balances, which the ledger reports as JSON in minor currency units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import sql_text
from ledgerloom.functions.strict_json import (
    parse_object_permissive,
    parse_object,
    quote_numbers,
)

_ENTRY_SCHEMA = "struct<type:string,creditDebitIndicator:string,amount:struct<amount:string,currency:string>>"

# Fast path: nearly every report has one cleared entry with an integer amount, and a booked entry
# before or after it. Matching the whole string with this regex is much faster than parsing the JSON.
_STANDARD_ENTRY_PATTERN = (
    r'\{{"type":"Interim{kind}","creditDebitIndicator":"(?:(?<debit{n}>DEBIT)|CREDIT)",'
    r'"amount":\{{"amount":(?<quote{n}>"?)(?<minor{n}>0|[1-9]\d{{0,15}})\k<quote{n}>,"currency":"\w*"\}}\}}'
)
_STANDARD_REPORT_PATTERN = (
    r'\A\{"balances":\['
    rf"(?:{_STANDARD_ENTRY_PATTERN.format(kind='Booked', n=1)}, ?)?"
    rf"{_STANDARD_ENTRY_PATTERN.format(kind='Cleared', n='')}"
    rf"(?:, ?{_STANDARD_ENTRY_PATTERN.format(kind='Booked', n=2)})?"
    r"\]\}\z"
)


def balance_entries(column: str = "balance") -> Column:
    """Parse the ``balances`` array from a JSON column; null if the JSON is invalid or has no such array."""
    return F.expr(_parse_entries_sql(column))


def entry_amount(entry: str) -> Column:
    """Return an entry's signed amount in major units; null if it is missing, non-numeric or too large."""
    return F.expr(_signed_amount_sql(entry))


def cleared_balance(column: str = "balance") -> Column:
    """Return the signed amount of the first InterimCleared entry, or 0 if it cannot be parsed.

    Falls back to JSON parsing only for values that do not match the standard format.
    """
    pattern = sql_text(f"{_STANDARD_REPORT_PATTERN}|(?s).+")
    replacement = sql_text("${debit}${minor}")
    minor_units = f"nullif(replace(regexp_replace({column}, {pattern}, {replacement}), 'DEBIT', '-'), '')"
    cleared_entries = (
        f"filter({_parse_entries_sql(column)}, entry -> entry.type = 'InterimCleared')"
    )
    parsed_amount = (
        f"get(transform({cleared_entries}, entry -> {_signed_amount_sql('entry')}), 0)"
    )
    return F.expr(f"coalesce(bigint({minor_units}) * 0.01, {parsed_amount}, 0)")


def _parse_entries_sql(column: str) -> str:
    """Build SQL that parses the entries, isolating malformed ones. A per-entry fallback handles duplicate keys."""
    as_structs = parse_object_permissive(column, f"balances array<{_ENTRY_SCHEMA}>")
    as_strings = parse_object(quote_numbers(column), "balances array<string>")
    return f"coalesce({as_structs}.balances, transform({as_strings}.balances, entry -> from_json(entry, '{_ENTRY_SCHEMA}')))"


def _signed_amount_sql(entry: str) -> str:
    """Build SQL for an entry's signed amount in major units.

    Multiplying a 38-digit decimal would lose precision, so the largest amounts are scaled with an exponent.
    """
    minor_units = f"{entry}.amount.amount"
    major_units = f"""coalesce(try_cast({minor_units} AS decimal(35,7)) * 0.01,
                         try_cast(string(try_cast({minor_units} AS decimal(38,7))) || 'e-2' AS decimal(38,9)))"""
    return f"IF({entry}.creditDebitIndicator = 'DEBIT', -{major_units}, {major_units})"

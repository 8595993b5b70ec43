"""Arithmetic on UTC ``timestamp_ntz`` columns, independent of the session time zone.

``date_trunc`` and ``unix_micros`` are avoided because they convert through the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_month(column: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(date({column}), 'month')")


def truncate_to_hour(column: str) -> Column:
    """Truncate the timestamp to the start of the hour."""
    return F.expr(
        f"CAST(date({column}) AS timestamp_ntz) + make_dt_interval(0, hour({column}))"
    )


def epoch_micros(column: str) -> Column:
    return F.expr(
        f"bigint(CAST({column} - TIMESTAMP_NTZ '1970-01-01' AS decimal(19,6)) * 1000000)"
    )

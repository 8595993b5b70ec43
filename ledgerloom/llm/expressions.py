"""Helpers for array expressions that must run in near-linear time in the text length."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark otherwise inlines a named column into the lambdas that use it and re-evaluates it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal in a single call, regardless of the number of elements."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array of non-negative integers in log2(n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def stride_exponents(items: Column) -> Column:
        return F.sequence(F.lit(0), F.length(F.bin(F.size(items))) - 1)

    return let(
        values, lambda items: F.aggregate(stride_exponents(items), items, scan_step)
    )


def array_sum(values: Column, data_type: str = "long") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, value: acc + value)

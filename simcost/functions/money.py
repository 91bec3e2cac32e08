"""Exact monetary arithmetic. Amounts are always decimals and are never converted."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from simcost.functions.text import as_column, translate_value
from simcost.suppliers import AMOUNT, COUNT, SUPPLIERS

MONEY = "decimal(28,6)"
COSTS = ("rental", "data", "sms", "total")

# Valid numeric formats on invoices: no plus sign, exponent, thousands separator or padding.
NUMBER_PATTERNS = {
    AMOUNT: r"\A-?[0-9]{1,12}(\.[0-9]{1,6})?\z",
    COUNT: r"\A-?[0-9]{1,12}\z",
}


def plain_number(text: Column | str, data_type: str = AMOUNT) -> Column:
    """Parse a plain numeric string; return null for values such as `TRUE`, `(0.42)` or `1e3`."""
    text = as_column(text)
    return F.when(text.rlike(NUMBER_PATTERNS[data_type]), text.try_cast(data_type))


def add_strict(*amounts: Column | str) -> Column:
    """Sum amounts row-wise; return null if any amount is null."""
    return reduce(add, map(as_column, amounts)).cast(MONEY)


def add_skip_null(*amounts: Column | str) -> Column:
    """Sum amounts row-wise, treating nulls as zero."""
    return add_strict(*map(F.zeroifnull, amounts))


def money_sum(amount: Column | str) -> Column:
    """Sum `amount` over a group, ignoring nulls; return zero if there are no non-null values."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY)


def money_sums(*columns: str) -> list[Column]:
    """Return a `money_sum` aggregate for each column, aliased to the column's name."""
    return [F.expr(f"CAST(coalesce(sum({c}), 0) AS {MONEY}) AS {c}") for c in columns]


def currency_of(supplier: Column | str = "supplier") -> Column:
    return translate_value(supplier, {s.name: s.currency for s in SUPPLIERS})

"""Column expressions for cleaning identifiers and labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def identifier_to_string(identifier: Column | str) -> Column:
    """Cast an identifier to string for use as a join key, preserving nulls."""
    return as_column(identifier).cast("string")


def first_digit_run(text: Column | str) -> Column:
    """Extract the first sequence of digits 0-9, or null if there is none."""
    return F.regexp_substr(text, F.lit("[0-9]+"))


def strip_wrappers(text: Column | str, *characters: str) -> Column:
    """Trim each of `characters` in turn from both ends."""
    for character in characters:
        text = F.btrim(text, F.lit(character))
    return as_column(text)


def unwrap_formula(text: Column | str) -> Column:
    """Strip the formula wrapper, as in `="0042"`, that stops spreadsheets parsing text as a number."""
    return strip_wrappers(text, "=", '"')


def unwrap_apostrophes(text: Column | str) -> Column:
    return strip_wrappers(text, "'")


def is_placeholder(identifier: Column | str) -> Column:
    """Check whether an identifier is a placeholder: null, empty or all zeros."""
    return F.coalesce(strip_wrappers(identifier, "0") == "", F.lit(True))


def is_not_in(value: Column | str, excluded_values: Iterable) -> Column:
    """Like SQL's NOT IN, except that it keeps nulls."""
    value = as_column(value)
    return value.isNull() | ~value.isin(list(excluded_values))


def translate_value(value: Column | str, mapping: Mapping) -> Column:
    """Look up `value` in a small literal mapping, returning null if it is not found."""
    return F.try_element_at(
        F.create_map(*(F.lit(x) for kv in mapping.items() for x in kv)), value
    )

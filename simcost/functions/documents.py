"""Strict parsing of JSON documents and CSV records stored in string columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from simcost.functions.text import as_column

_END_SENTINEL = "end of document 5f0c1e7a"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the opening quote of a string element that would be mistaken for an object once unquoted.
_OBJECT_LIKE_STRING = r'[\[,]\s*+"(?=\{|\\u007[bB])'
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_JSON_STRING})*+)({_JSON_NUMBER})(?!\s*+:)'

_CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'
_CSV_RECORD = rf"\A(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z"


def document_entries(body: Column | str, path: Sequence[str] = ()) -> Column:
    """Extract the elements of the JSON array at `path` as an array of strings.

    Returns null if the array is missing or `body` is not a single valid document. Elements are only
    split here, so a page can be any size and an invalid element cannot affect the others.
    """
    schema = "array<string>"
    sentinel = f'["{_END_SENTINEL}"]'
    for key in reversed(path):
        schema = f"struct<{key}: {schema}>"
        sentinel = f'{{"{key}": {sentinel}}}'
    parsed = _parse_with_sentinel(
        F.regexp_replace(body, _OBJECT_LIKE_STRING, "$0-"), sentinel, schema
    )

    def extract_if_valid(arrays: Column) -> Column:
        return F.when(
            F.get(arrays, 1) == F.array(F.lit(_END_SENTINEL)), F.get(arrays, 0)
        )

    # Bind the result to a lambda variable so that the JSON is parsed once for both references.
    return F.transform(
        F.array(reduce(Column.getField, path, parsed)), extract_if_valid
    )[0]


def is_valid_document(body: Column | str) -> Column:
    return F.get(
        _parse_with_sentinel(body, f'"{_END_SENTINEL}"', "string"), 1
    ).eqNullSafe(_END_SENTINEL)


def _parse_with_sentinel(body: Column | str, sentinel: str, schema: str) -> Column:
    """Parse `body` as the first element of an array that ends with `sentinel`.

    Spark's parser stops after the first complete value and ignores trailing content. Finding the
    sentinel as the second element confirms that `body` is exactly one JSON document.
    """
    return F.from_json(
        F.concat(F.lit("["), body, F.lit(f",{sentinel}]")),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )


def quote_numbers(body: Column | str) -> Column:
    """Convert every JSON number to a string so that parsing preserves it exactly as written."""
    return F.regexp_replace(body, _UP_TO_NEXT_NUMBER, '$1"$2"')


def is_object(entry: Column | str) -> Column:
    """Check whether an element returned by `document_entries` is a JSON object."""
    return as_column(entry).startswith("{")


def parse_members(entry: Column | str, schema: str) -> Column:
    """Parse the fields in `schema` from a JSON object, keeping the last value of a duplicate key.

    A field with a mismatched type is null, except that any value can be read as a string, in which
    case integers keep all their digits. A variant field is SQL null only if it is absent; JSON null
    is preserved as a value.
    """
    return F.from_json(entry, schema, _STRICT_JSON_OPTIONS)


def split_record(line: Column | str) -> Column:
    """Split a CSV record into unquoted fields; return null if a quote is unterminated.

    `from_csv` needs the field count in advance and silently repairs malformed quotes, so it
    cannot distinguish a valid line from a truncated one.
    """
    line = as_column(line)
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_CSV_FIELD}),")
    )

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_RECORD), F.transform(fields, unquote)
    )

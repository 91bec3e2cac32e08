"""Parsers that flatten stored supplier API responses into rows.

Each parser takes `api_responses` rows and returns one row per object in the body's array, with the
`response_id` and the 1-based `position` in the array. Unparseable bodies produce no rows; use
`find_unparseable_responses` to list them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simcost.functions.dates import billing_month, parse_day
from simcost.functions.documents import (
    document_entries,
    is_object,
    is_valid_document,
    parse_members,
    quote_numbers,
)
from simcost.functions.money import plain_number
from simcost.functions.sims import CONNECTION_MEMBERS, extract_tariff
from simcost.functions.text import identifier_to_string
from simcost.session import create_local_df
from simcost.suppliers import TEXT, WL_LAYOUT

# JSON path to the array in each endpoint's response body.
ARRAY_PATHS = {
    "sim_list": ("sims",),
    "sim_details": (),
    "sim_page": ("data", "sims"),
    "invoice_list": (),
    "invoice_body": (),
}

_RESPONSE_FILE_PATTERN = r"/([^/]+)/([^/]+)/([0-9]+)(?:_([^/]*))?\.json\z"


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses stored as `<supplier>/<endpoint>/<response_id>[_<invref>].json`."""
    files_df = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.json"
    ).load(folder, format="binaryFile")

    def extract_from_path(group: int) -> Column:
        return F.regexp_extract("path", _RESPONSE_FILE_PATTERN, group)

    return files_df.where(F.col("path").rlike(_RESPONSE_FILE_PATTERN)).select(
        extract_from_path(3).cast("bigint").alias("response_id"),
        extract_from_path(1).alias("supplier"),
        extract_from_path(2).alias("endpoint"),
        F.nullif(extract_from_path(4), F.lit("")).alias("invref"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.col("content").cast("string").alias("body"),
    )


def find_unparseable_responses(
    responses: DataFrame, endpoints: Iterable[str]
) -> DataFrame:
    """Return responses from `endpoints` with no array at the expected path, adding a `reason`."""
    endpoints = list(endpoints)
    arrays = [
        F.when(F.col("endpoint") == name, document_entries("body", ARRAY_PATHS[name]))
        for name in endpoints
    ]
    reason = (
        F.when(F.col("body").isNull(), "no_body")
        .when(is_valid_document("body"), "unexpected_shape")
        .otherwise("invalid_json")
    )
    filtered_df = responses.where(F.col("endpoint").isin(endpoints))
    return filtered_df.where(F.coalesce(*arrays).isNull()).withColumn("reason", reason)


def _entries(
    responses: DataFrame, endpoint: str, schema: str, *passthrough_cols: str
) -> DataFrame:
    """Explode the body's array into one row per object, parsed with `schema` into `entry`."""
    array = document_entries("body", ARRAY_PATHS[endpoint])
    return (
        responses.where(F.col("endpoint") == endpoint)
        .select(
            *passthrough_cols,
            "response_id",
            F.posexplode(array).alias("place", "entry"),
        )
        .where(is_object("entry"))
        .withColumn("entry", parse_members("entry", schema))
        .selectExpr(*passthrough_cols, "response_id", "place + 1 AS position", "entry")
    )


def _parse_text_entries(
    responses: DataFrame,
    endpoint: str,
    field_names: Sequence[str],
    *passthrough_cols: str,
    first: str | None = None,
) -> DataFrame:
    """Parse `field_names` as string columns, preceded by the optional DDL field `first`."""
    schema = ", ".join(
        [*filter(None, [first]), *(f"{name} string" for name in field_names)]
    )
    return (
        _entries(responses, endpoint, schema, *passthrough_cols)
        .select("*", "entry.*")
        .drop("entry")
    )


def parse_wl_sim_list(responses: DataFrame) -> DataFrame:
    """Parse the list of WL and Intelligent SIMs."""
    field_names = ("iccid", "imsi", "msisdn", "status", "workflow_status")
    return _parse_text_entries(responses, "sim_list", field_names, first="id bigint")


def parse_sim_tariff_details(responses: DataFrame) -> DataFrame:
    """Parse the tariff and network of WL and Intelligent SIMs."""
    fields = {"iccid": identifier_to_string("entry.iccid"), **extract_tariff("entry")}
    details_df = _entries(
        responses, "sim_details", f"iccid string, {CONNECTION_MEMBERS}"
    )
    return details_df.withColumns(fields).drop("entry")


def eseye_sim_list(responses: DataFrame) -> DataFrame:
    """Parse the provisioned Eseye SIMs from all response pages."""
    return _parse_text_entries(
        responses, "sim_page", ("iccid", "imsi", "msisdn", "status", "package_id")
    )


def parse_invoice_list(responses: DataFrame) -> DataFrame:
    """Parse available invoices and their billing `month` (null for drafts with no valid date)."""
    fields = {
        "invref": F.translate("invref", "/", "-"),
        "invoice_date": parse_day(F.col("date")),
    }
    entries_df = _parse_text_entries(
        responses, "invoice_list", ("invref", "date"), "supplier"
    )
    invoices_df = entries_df.withColumns(fields).drop("date")
    return invoices_df.withColumn("month", billing_month("invoice_date"))


def parse_invoice_lines(
    responses: DataFrame, invoices: Sequence[tuple[str, date, str]]
) -> DataFrame:
    """Parse typed line items for `invoices`, given as (supplier, month, invref) tuples.

    Pages of other invoices are filtered at the scan. Numeric fields are null unless they contain
    a plain number.
    """
    schema = "supplier string, invoice_month date, invref string"
    invoice_keys_df = F.broadcast(
        create_local_df(responses.sparkSession, invoices, schema)
    )
    pages_df = (
        responses.where(F.col("invref").isin([invref for _, _, invref in invoices]))
        .join(invoice_keys_df, ["supplier", "invref"])
        .withColumn("body", quote_numbers("body"))
    )
    numeric_cols = {
        c.name: plain_number(c.name, c.type) for c in WL_LAYOUT.cells if c.type != TEXT
    }
    field_names = [cell.name for cell in WL_LAYOUT.cells]
    lines_df = _parse_text_entries(
        pages_df, "invoice_body", field_names, "supplier", "invoice_month", "invref"
    )
    return lines_df.withColumns(numeric_cols)

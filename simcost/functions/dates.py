"""Month, timestamp and report name expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from simcost.functions.text import as_column

# Date format pattern for each month label style.
MONTH_FORMATS = {
    "invoice": "yyyyMM",
    "report": "yyyy-MM (MMM)",
    "summary": "MM-yyyy",
    "snapshot": "yy-MMM",
}

# Column name -> (month label style, file name template taking the month and supplier).
FILE_NAMES = {
    "invoice_name": ("invoice", "%s_invoice_%s.csv"),
    "itemised_name": ("report", "%s %s Itemised Report.csv"),
    "summary_name": ("report", "%s - %s - Summary Report.csv"),
}


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz`."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def previous_instant(timestamp: Column | str) -> Column:
    """Return `timestamp` minus one microsecond, the smallest representable step."""
    return as_column(timestamp) - F.expr("INTERVAL 1 MICROSECOND")


def parse_timestamp(text: Column | str, default: date | None = None) -> Column:
    """Parse an ISO string as a `timestamp_ntz`, ignoring any trailing `Z`.

    Null input falls back to midnight on `default`, if provided.
    """
    parsed = as_column(text).cast("timestamp_ntz")
    return parsed if default is None else F.coalesce(parsed, start_of_day(default))


def parse_day(text: Column | str) -> Column:
    """Parse a valid yyyy-MM-dd date; return null for anything else."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def start_of_month(timestamp: Column | str) -> Column:
    return F.trunc(timestamp, "MM")


def billing_month(invoice_date: Column | str) -> Column:
    """Return the month an invoice covers, which is the month before `invoice_date`."""
    return F.add_months(start_of_month(invoice_date), -1)


def month_index(timestamp: Column | str) -> Column:
    """Return months since year zero, so that consecutive months are consecutive integers."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_from_index(index: Column | str) -> Column:
    """Convert a `month_index` value to the first day of that month."""
    return F.add_months(F.expr("DATE '1970-01-01'"), as_column(index) - 1970 * 12)


def month_label(month: Column | str, style: str) -> Column:
    """Format a month using one of the `MONTH_FORMATS` styles."""
    return F.date_format(month, MONTH_FORMATS[style])


def file_names(month: Column | str, supplier: Column | str) -> dict[str, Column]:
    """Build the standard invoice and report file names for a supplier and month."""
    return {
        name: F.format_string(template, month_label(month, style), supplier)
        for name, (style, template) in FILE_NAMES.items()
    }

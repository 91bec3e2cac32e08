"""Discover and validate delivered CSV invoices, and parse them into typed lines.

Processing is based on an *inbox* DataFrame with one row (`file_path`, `line_no`, `line_text`) per
line of text. Each file is parsed using its own header, which Spark's CSV source cannot do when
reading multiple files in one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simcost.functions.documents import split_record
from simcost.functions.money import NUMBER_PATTERNS
from simcost.operators.skew import broadcast_if_small
from simcost.session import create_local_df, stage
from simcost.suppliers import AMOUNT, COUNT, SUPPLIER_NAMES, SUPPLIERS, InvoiceLayout

_INVOICE_FILE_PATTERN = rf"(?:\A|/)(?!0000)([0-9]{{4}})(0[1-9]|1[0-2])_invoice_({'|'.join(SUPPLIER_NAMES)})\.csv\z"
_BOM_PATTERN = r"\A\uFEFF+"


def with_split_positions(text_df: DataFrame) -> DataFrame:
    """Tag each row of a text scan with its source file path and input split offset."""
    return text_df.selectExpr(
        # The path is a percent-encoded URI, so a literal `+` must not be decoded as a space.
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Build an inbox by adding line numbers to the unshuffled output of `with_split_positions`.

    A line number is the row's position in its split plus the line count of the file's earlier
    splits, so large files are numbered in parallel without sorting their lines.
    """
    split_keys = ["file_path", "split_start"]
    lines_df = stage(scanned_df.withColumn("serial", F.monotonically_increasing_id()))
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.expr("count(*) AS lines"), F.expr("max(serial) AS last_serial"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - F.col("last_serial")).alias(
                "shift"
            ),
        )
    )
    return lines_df.join(broadcast_if_small(stage(offsets_df)), split_keys).selectExpr(
        "file_path", "serial + shift AS line_no", "line_text"
    )


def filter_by_file_name(inbox_df: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Keep lines from files whose base name is in `file_names`, regardless of folder."""
    return inbox_df.where(
        F.substring_index("file_path", "/", -1).isin(list(file_names))
    )


def read_inbox(
    spark: SparkSession, folder: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read files under `folder` into an inbox. If `file_names` is given, only those are opened."""
    scanned_df = with_split_positions(spark.read.text(folder, recursiveFileLookup=True))
    return number_lines(
        scanned_df
        if file_names is None
        else filter_by_file_name(scanned_df, file_names)
    )


def parse_invoice_file_name(files_df: DataFrame) -> DataFrame:
    """Add `supplier` and `month` from a `YYYYMM_invoice_SUPPLIER.csv` name (null if no match)."""
    year, month, supplier = (
        F.regexp_extract("file_path", _INVOICE_FILE_PATTERN, i) for i in (1, 2, 3)
    )
    return files_df.withColumns(
        {
            "supplier": F.nullif(supplier, F.lit("")),
            "month": F.make_date(year.try_cast("int"), month.try_cast("int"), F.lit(1)),
        }
    )


def discover_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """List invoice files under `folder` with their supplier and month, without reading them."""
    files_df = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    return parse_invoice_file_name(files_df.selectExpr("path AS file_path")).where(
        "supplier IS NOT NULL"
    )


def summarise_inbox_files(inbox_df: DataFrame) -> DataFrame:
    """Return one row per file with its `line_count`, plus `supplier` and `month` for invoices."""
    return parse_invoice_file_name(
        inbox_df.groupBy("file_path").agg(F.expr("count(*) AS line_count"))
    )


def describe_delivery(inbox_df: DataFrame, stored_months_df: DataFrame) -> DataFrame:
    """Flag which files are invoices and whether their supplier and month are already stored.

    `stored_months_df` must contain distinct (supplier, month) pairs.
    """
    # Small enough to broadcast: at most one row per supplier and month.
    stored_flags_df = F.broadcast(stored_months_df.withColumn("held", F.lit(True)))
    return (
        summarise_inbox_files(inbox_df)
        .join(stored_flags_df, ["supplier", "month"], "left")
        .selectExpr(
            "file_path",
            "supplier IS NOT NULL AS is_invoice",
            "supplier",
            "month",
            "IF(supplier IS NULL, NULL, held IS NOT NULL) AS already_stored",
            "line_count",
        )
    )


def _create_layouts_df(spark: SparkSession) -> DataFrame:
    def get_cell_indices(layout: InvoiceLayout, data_type: str) -> list[int]:
        return [i for i, cell in enumerate(layout.cells) if cell.type == data_type]

    rows = [
        (
            supplier.name,
            supplier.layout.header_line,
            [cell.header for cell in supplier.layout.cells],
            get_cell_indices(supplier.layout, AMOUNT),
            get_cell_indices(supplier.layout, COUNT),
        )
        for supplier in SUPPLIERS
    ]
    return create_local_df(
        spark,
        rows,
        "supplier string, header_line int, required array<string>, "
        "amount_cells array<int>, count_cells array<int>",
    )


def validate_headers(inbox_df: DataFrame) -> DataFrame:
    """Return one row per invoice file with its header validation result and column positions.

    `header_ok` is true if the header contains each required column exactly once; `missing_columns`
    and `repeated_columns` list any violations. The result is staged because it is reused.
    """
    max_header_line = max(supplier.layout.header_line for supplier in SUPPLIERS)
    leading_line_exprs = [
        F.expr(f"max(IF(line_no = {n}, line_text, NULL))")
        for n in range(1, max_header_line + 1)
    ]
    # Deduplicate lines after `max_header_line` to one row per file before comparing any strings.
    leading_lines_df = (
        inbox_df.selectExpr(
            "file_path",
            f"least(line_no, {max_header_line + 1}) AS line_no",
            f"IF(line_no <= {max_header_line}, line_text, NULL) AS line_text",
        )
        .distinct()
        .groupBy("file_path")
        .agg(F.array(*leading_line_exprs).alias("top"))
    )
    header = split_record(
        F.regexp_replace(F.expr("top[header_line - 1]"), _BOM_PATTERN, "")
    )
    headers_df = (
        parse_invoice_file_name(leading_lines_df)
        .join(F.broadcast(_create_layouts_df(inbox_df.sparkSession)), "supplier")
        .withColumn("header", F.coalesce(header, F.array()))
        .selectExpr(
            "file_path",
            "supplier",
            "month",
            "array_except(required, header) AS missing_columns",
            "filter(required, r -> size(filter(header, h -> h = r)) > 1) AS repeated_columns",
            "header_line",
            "size(header) AS width",
            "transform(required, r -> int(array_position(header, r)) - 1) AS places",
            "amount_cells",
            "count_cells",
        )
        .withColumn(
            "header_ok", F.expr("size(missing_columns) + size(repeated_columns) = 0")
        )
    )
    return stage(headers_df)


def validate_lines(inbox_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return each data line with its `cells` in layout order, or a `reason` if it is invalid."""

    def has_malformed_number(indices_col: str, data_type: str) -> Column:
        return F.exists(
            indices_col, lambda i: ~F.get("cells", i).rlike(NUMBER_PATTERNS[data_type])
        )

    extra_field_text = F.expr("array_join(slice(fields, width + 1, size(fields)), '')")
    rejection_reason = (
        F.when(F.expr("NOT header_ok"), "bad_header")
        .when(F.expr("fields IS NULL"), "open_quote")
        .when(F.expr("size(fields) < width"), "too_few_fields")
        .when(extra_field_text != "", "surplus_field")
        .when(
            has_malformed_number("amount_cells", AMOUNT)
            | has_malformed_number("count_cells", COUNT),
            "not_a_number",
        )
    )
    return (
        inbox_df.where("line_text != ''")
        .join(broadcast_if_small(headers_df), "file_path")
        .where("line_no > header_line")
        # Wrap the split in a generator so the optimiser does not inline it into downstream filters.
        .withColumn("fields", F.explode(F.array(split_record("line_text"))))
        .withColumn(
            "cells", F.expr("transform(places, p -> nullif(get(fields, p), ''))")
        )
        .withColumn("reason", rejection_reason)
        .selectExpr(
            "file_path",
            "line_no",
            "supplier",
            "month AS invoice_month",
            "reason",
            "IF(reason IS NULL, cells, NULL) AS cells",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
        )
    )


def good_lines(validated_df: DataFrame, layout: InvoiceLayout) -> DataFrame:
    """Return the valid lines for `layout`, cast to its column types."""
    cast_exprs = [
        f"CAST(cells[{i}] AS {cell.type}) AS {cell.name}"
        for i, cell in enumerate(layout.cells)
    ]
    return validated_df.where(
        F.col("reason").isNull() & F.col("supplier").isin(layout.suppliers)
    ).selectExpr("file_path", "line_no", "supplier", "invoice_month", *cast_exprs)


def bad_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("reason IS NOT NULL").drop("cells")


def select_header_results(headers_df: DataFrame) -> DataFrame:
    return headers_df.selectExpr(
        "file_path",
        "supplier",
        "month",
        "header_ok",
        "missing_columns",
        "repeated_columns",
    )


def count_lines(headers_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Count the valid and invalid data lines in each invoice file."""
    counts_df = validated_df.groupBy("file_path").agg(
        F.expr("count(*) AS lines"), F.expr("count(reason) AS bad")
    )
    return headers_df.join(counts_df, "file_path", "left").selectExpr(
        "file_path",
        "supplier",
        "month",
        "header_ok",
        "coalesce(lines - bad, 0) AS good_lines",
        "coalesce(bad, 0) AS bad_lines",
    )

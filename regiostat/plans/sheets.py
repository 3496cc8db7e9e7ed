"""Profiles and scans of exported workbook sheets.

Workbooks are exported as a table of cells ``(workbook, sheet, row_no,
col_no, value)``; absent cells are empty.  The jobs scan every sheet of every
workbook at once, grouped by (workbook, sheet): which sheets carry figures,
how far each column is filled and how wide each header is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sheet names that hold procedures, logs or raw data rather than exported figures.
RESERVED_SHEETS = ("Procedures", "Log", "Data2", "Data", "Sheet1")


def is_filled(value: Column) -> Column:
    """A cell is filled when it is not null and not empty (a single space counts)."""
    return value.isNotNull() & (value != "")


def sheets_except(cells: DataFrame, skip: tuple[str, ...] = RESERVED_SHEETS,
                  sheet_col: str = "sheet") -> DataFrame:
    """Cells of every sheet whose name, ignoring case, is not in ``skip`` (names compared whole)."""
    lowered = [s.lower() for s in skip]
    return cells.where(~F.coalesce(F.lower(F.col(sheet_col)).isin(*lowered), F.lit(False)))


def sheet_last_rows(cells: DataFrame) -> DataFrame:
    """Last filled row of every column (1 when empty), columns 1..the sheet's widest column."""
    sheet = ["workbook", "sheet"]
    widths = cells.groupBy(*sheet).agg(F.max("col_no").alias("__width"))
    columns = widths.select(*sheet, F.explode(F.sequence(F.lit(1), F.col("__width")))
                            .alias("col_no"))
    last = (cells.where(is_filled(F.col("value")))
            .groupBy(*sheet, "col_no").agg(F.max("row_no").alias("__last")))
    return (columns.join(last, [*sheet, "col_no"], "left")
            .select(*sheet, F.col("col_no").cast("int").alias("col_no"),
                    F.coalesce(F.col("__last"), F.lit(1)).cast("long").alias("last_row")))


def sheet_header_widths(cells: DataFrame) -> DataFrame:
    """Last filled column of row 1 of every sheet (1 when row 1 is empty)."""
    header = F.max(F.when((F.col("row_no") == 1) & is_filled(F.col("value")), F.col("col_no")))
    return (cells.groupBy("workbook", "sheet")
            .agg(F.coalesce(header, F.lit(1)).cast("int").alias("header_width")))


def sheet_rows(cells: DataFrame) -> DataFrame:
    """Rows of every sheet below its header, with their values listed by column position.

    All lists of a sheet are as long as its largest ``col_no``; absent cells
    are null.  Header names play no part.
    """
    sheet = ["workbook", "sheet"]
    widths = cells.groupBy(*sheet).agg(F.max("col_no").alias("width"))
    # One shuffle by row serves both aggregations.
    filled = (cells.where("row_no > 1").repartition(*sheet, "row_no")
              .groupBy(*sheet, "row_no", "col_no").agg(F.max("value").alias("value"))
              .groupBy(*sheet, "row_no")
              .agg(F.map_from_entries(F.collect_list(F.struct("col_no", "value"))).alias("cells")))
    values = F.transform(F.sequence(F.lit(1), F.col("width")),
                         lambda i: F.try_element_at("cells", i))
    return filled.join(widths, sheet).select(*sheet, "row_no", values.alias("values"))


def scan_sheet_folder(spark, folder: str, schema, skip: tuple[str, ...] = RESERVED_SHEETS,
                      transform=None, options: dict[str, str] | None = None) -> DataFrame:
    """Read a folder of CSV sheet exports (one file per sheet) except reserved sheets.

    The sheet name is the file name without its extension, taken from the
    scan's file metadata; ``transform`` is applied to the kept rows.
    """
    reader = spark.read.schema(schema).option("header", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.csv(folder).withColumn(
        "sheet", F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1))
    kept = sheets_except(df, skip)
    return transform(kept) if transform is not None else kept


def write_sheet_numbers(cells: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write the cells below the headers, split into numbers and other text, in one pass.

    A number is an optional minus, digits, and optionally a comma or point with
    the decimals; empty cells and ``-`` are neither.  Returns the numbers with
    their column's ``header``, and the cells set aside with their ``value``.
    """
    column = ["workbook", "sheet", "col_no"]
    headers = (cells.where("row_no = 1").groupBy(*column).agg(F.max("value").alias("header")))
    text = F.trim("value")
    number = F.when(text.rlike(r"^-?[0-9]+([.,][0-9]+)?\z"),
                    F.translate(text, ",", ".").cast("double"))
    split = (cells.where((F.col("row_no") > 1) & ~text.isin("", "-"))
             .join(headers, column, "left")
             .select("workbook", "sheet", "row_no", "col_no", "header", number.alias("number"), "value")
             .withColumn("outcome", F.when(F.col("number").isNull(), "text").otherwise("number")))
    split.write.partitionBy("outcome").parquet(target)
    written = cells.sparkSession.read.schema(split.schema).parquet(target)
    return (written.where("outcome = 'number'").drop("outcome", "value"),
            written.where("outcome = 'text'").drop("outcome", "number"))

"""Extract tables from spreadsheets stored as one row per cell.

The input holds one sheet per file, with columns `file_path`, `row_no`, `col_no` and `cell`. Blank cells are
missing or null, and a merged range has its value in its first cell only.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence

from tablewright.functions.logic import any_of
from tablewright.operators.joins import join_group_columns, with_group_aggregates
from tablewright.operators.series import forward_fill, split_long_series
from tablewright.runtime import repartition_for_fan_out

FILE_COLUMN = "file_path"
ROWS_PER_BAND = 512


def get_non_blank_cells(cells: DataFrame, sheet_no: int) -> DataFrame:
    """Return the non-blank cells of the given sheet in every file."""
    return cells.filter(
        (F.col("sheet_no") == sheet_no) & F.col("cell").isNotNull()
    ).drop("sheet_no")


def select_sheet_region(
    sheet: DataFrame, first_row: int, footer_rows: int
) -> DataFrame:
    """Select the cells from `first_row` on, excluding the footer that ends at each file's last non-blank row."""
    body = with_group_aggregates(
        sheet.filter(F.col("row_no") >= first_row), [FILE_COLUMN], _last=F.max("row_no")
    )
    return body.filter(F.col("row_no") <= F.col("_last") - footer_rows).drop("_last")


def _pivot_cells(
    sheet: DataFrame, group_col: str, pivot_col: str, positions: Mapping[str, int]
) -> DataFrame:
    agg_exprs = [
        expr(f"max(if({pivot_col} = {position}, cell, NULL))").alias(name)
        for name, position in positions.items()
    ]
    return sheet.groupBy(FILE_COLUMN, group_col).agg(*agg_exprs)


def pivot_sheet_rows(sheet: DataFrame, columns: Mapping[str, int]) -> DataFrame:
    """Pivot to one row per sheet row that has any cell. `columns` maps output names to column numbers."""
    return _pivot_cells(sheet, "row_no", "col_no", columns)


def fill_merged_cells(
    df: DataFrame,
    order_col: str,
    cols: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Forward-fill merged cells along `row_no` (down) or `col_no` (right) within each file."""
    df, series = split_long_series(df, [FILE_COLUMN], [order_col], sized_by)
    return series.unsplit(forward_fill(df, series, cols))


def flatten_headers(
    sheet: DataFrame,
    header_rows: Mapping[str, int],
    merged_levels: Sequence[str],
    first_col: int,
    trailing_cols: int = 0,
) -> DataFrame:
    """Return one row per sheet column with its header values. `header_rows` maps level names to row numbers.

    Columns range from `first_col` to the sheet's last non-blank column minus `trailing_cols`, including
    entirely blank ones. The `merged_levels` are forward-filled from left to right.
    """
    widths = sheet.groupBy(FILE_COLUMN).agg(
        (F.max("col_no") - trailing_cols).alias("_last")
    )
    columns = widths.filter(F.col("_last") >= first_col).select(
        FILE_COLUMN, explode(sequence(lit(first_col), "_last")).alias("col_no")
    )
    headers = _pivot_cells(
        sheet.filter(F.col("row_no").isin(*header_rows.values())),
        "col_no",
        "row_no",
        header_rows,
    )
    return fill_merged_cells(
        columns.join(headers, [FILE_COLUMN, "col_no"], "left"),
        "col_no",
        merged_levels,
        sized_by=columns,
    )


def drop_subtotals(
    df: DataFrame,
    col: str,
    prefixes: Sequence[str] = (),
    suffixes: Sequence[str] = (),
    fragments: Sequence[str] = (),
) -> DataFrame:
    """Drop rows whose label is null or matches any of the given prefixes, suffixes or substrings (`fragments`)."""
    label = F.col(col)
    conditions = [
        *map(label.startswith, prefixes),
        *map(label.endswith, suffixes),
        *map(label.contains, fragments),
    ]
    return df.filter(label.isNotNull() & ~any_of(conditions))


def build_sheet_grid(
    sheet: DataFrame, rows: DataFrame, columns: DataFrame
) -> DataFrame:
    """Cross join `rows` and `columns` within each file, keeping their labels, and left join the `cell` values.

    Every row in `rows` must have at least one cell in the sheet.
    """
    # Replicate the columns for each band of rows, so that a very large sheet is spread over many tasks.
    band = expr(f"row_no div {ROWS_PER_BAND}").alias("_band")
    band_keys = [FILE_COLUMN, "_band"]
    replicated = join_group_columns(
        repartition_for_fan_out(sheet.select(FILE_COLUMN, band).distinct(), *band_keys),
        columns,
        [FILE_COLUMN],
    )
    grid = (
        repartition_for_fan_out(rows.select("*", band), *band_keys)
        .join(replicated, band_keys)
        .drop("_band")
    )
    return grid.join(sheet, [FILE_COLUMN, "row_no", "col_no"], "left")

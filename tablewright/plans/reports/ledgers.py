"""Meat ledger jobs: parse orders, receipts and shipments from sheets with multi-row headers, and predict orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tablewright.functions.dates import ISO_DATE_PATTERN, parse_dates
from tablewright.functions.numbers import parse_decimal, sum_or_zero
from tablewright.functions.text import concat_columns, split_part
from tablewright.models.forests import ForestSettings, fit_forest
from tablewright.models.regression_metrics import compute_regression_metrics
from tablewright.operators.series import Series, with_lag_features
from tablewright.operators.sheets import (
    FILE_COLUMN,
    drop_subtotals,
    fill_merged_cells,
    get_non_blank_cells,
    flatten_headers,
    build_sheet_grid,
    pivot_sheet_rows,
)
from tablewright.operators.splits import TRAIN_FILTER, split_random
from tablewright.plans.reports.paths import (
    filter_latest_versions,
    filter_by_kind,
    with_path_columns,
)
from tablewright.runtime import run_concurrently, materialize, resolve_output_dir
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import read_table

# The stock sheet has items in columns and dates in rows; the shipment sheet has dates in columns and items in rows.
STOCK_SHEET = 1
STOCK_FIRST_ROW = 11
STOCK_FIRST_COL = 5
STOCK_HEADER_ROWS = {"storage": 3, "cut": 4}
STOCK_LABEL_COLUMNS = {"date": 2, "movement": 4}
SHIPMENT_SHEET = 2
SHIPMENT_FIRST_ROW = 6
SHIPMENT_FIRST_COL = 10
SHIPMENT_HEADER_ROWS = {"date": 4, "measure": 5}
SHIPMENT_LABEL_COLUMNS = {"storage": 2, "cut": 3, "product": 4}

SHIPMENT_MEASURES = ("packs", "weight")


def _get_latest_sheet(cells: DataFrame, sheet_no: int) -> DataFrame:
    return materialize(
        get_non_blank_cells(
            filter_latest_versions(filter_by_kind(cells, "ledger")), sheet_no
        )
    )


def parse_stock_movements(cells: DataFrame) -> DataFrame:
    """Parse each month's latest ledger into one row per entry and item.

    Blank quantities become 0 and non-numeric quantities become null.
    """
    sheet = _get_latest_sheet(cells, STOCK_SHEET)
    header_levels = list(STOCK_HEADER_ROWS)
    headers = flatten_headers(sheet, STOCK_HEADER_ROWS, header_levels, STOCK_FIRST_COL)
    items = headers.withColumn("item", concat_columns(header_levels, "_"))
    items = with_path_columns(
        drop_subtotals(items, "item", prefixes=["Total_"], suffixes=["_Subtotal"]),
        "territory",
    )

    entries = pivot_sheet_rows(
        sheet.filter(col("row_no") >= STOCK_FIRST_ROW), STOCK_LABEL_COLUMNS
    )
    entries = fill_merged_cells(entries, "row_no", ["date"], sized_by=sheet).filter(
        "movement IS NOT NULL"
    )
    entries = entries.withColumns(
        {
            "entry_date": parse_dates("date", [ISO_DATE_PATTERN]),
            "kind": split_part("movement", "(", 1),
        }
    )

    quantity = when(col("cell").isNull(), 0.0).otherwise(parse_decimal("cell"))
    return build_sheet_grid(sheet, entries, items).select(
        FILE_COLUMN,
        "row_no",
        "col_no",
        "territory",
        "entry_date",
        "kind",
        "item",
        quantity.alias("quantity"),
    )


def parse_shipments(cells: DataFrame) -> DataFrame:
    """Parse packs and weight per product and day from each month's latest ledger, skipping the trailing total column."""
    sheet = _get_latest_sheet(cells, SHIPMENT_SHEET)
    label_cols = list(SHIPMENT_LABEL_COLUMNS)
    products = pivot_sheet_rows(
        sheet.filter(col("row_no") >= SHIPMENT_FIRST_ROW), SHIPMENT_LABEL_COLUMNS
    )
    products = fill_merged_cells(
        products, "row_no", label_cols, sized_by=sheet
    ).withColumn("item", concat_columns(label_cols, "_"))

    headers = flatten_headers(
        sheet, SHIPMENT_HEADER_ROWS, ["date"], SHIPMENT_FIRST_COL, trailing_cols=1
    )
    headers = headers.withColumn("entry_date", parse_dates("date", [ISO_DATE_PATTERN]))
    headers = headers.filter(
        col("entry_date").isNotNull() & col("measure").isin(*SHIPMENT_MEASURES)
    )

    amount = parse_decimal("cell")
    agg_exprs = [
        sum_or_zero(when(col("measure") == name, amount)).alias(name)
        for name in SHIPMENT_MEASURES
    ]
    grid = build_sheet_grid(
        sheet,
        products.filter("item IS NOT NULL"),
        with_path_columns(headers, "territory"),
    )
    return grid.groupBy(FILE_COLUMN, "item", "entry_date", "territory").agg(*agg_exprs)


def stock_ledger_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the purchase ledgers into daily rows per item and write orders and receipts to separate tables."""
    output_dir = resolve_output_dir(spark, out_dir)
    movements = materialize(
        parse_stock_movements(read_table(spark, data_dir, "report_cells"))
    )
    run_concurrently(
        spark,
        lambda: write_table(
            movements.filter("kind = 'order'"), f"{output_dir}/stock_orders"
        ),
        lambda: write_table(
            movements.filter("kind = 'receipt'"), f"{output_dir}/stock_receipts"
        ),
    )
    return movements


def shipment_ledger_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the wide-format shipment ledgers and write the daily packs and weight per product."""
    shipments = parse_shipments(read_table(spark, data_dir, "report_cells"))
    return write_table(shipments, f"{resolve_output_dir(spark, out_dir)}/shipments")


def stock_order_lag_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lags: int = 5,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict daily orders per item from lag features with a random forest and write error metrics per split."""
    item_keys = ["territory", "item"]
    orders = parse_stock_movements(read_table(spark, data_dir, "report_cells"))
    orders = orders.filter(
        "kind = 'order' AND entry_date IS NOT NULL AND quantity IS NOT NULL"
    )
    daily_demand = orders.groupBy(*item_keys, "entry_date").agg(
        F.sum("quantity").alias("demand")
    )

    feature_cols = [f"window_{i}" for i in range(1, lags + 1)]
    lagged = with_lag_features(
        daily_demand, Series(item_keys, ["entry_date"]), "demand", lags
    )
    examples = lagged.select(*item_keys, "entry_date", *feature_cols, "demand")
    examples = materialize(
        split_random(examples, 0.8, forest.seed, [*item_keys, "entry_date"])
    )
    predictions = fit_forest(
        examples.filter(TRAIN_FILTER), feature_cols, "demand", forest
    ).predict(examples, "predicted")
    metrics = compute_regression_metrics(predictions, "demand", "predicted", ["split"])
    write_table(metrics, f"{resolve_output_dir(spark, out_dir)}/stock_order_errors")
    return predictions

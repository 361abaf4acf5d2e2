"""Monthly vehicle reports: extract rows from spreadsheets, clean them and validate names against lookup tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_if,
    exists,
    inline,
    lit,
    min_by,
    nullifzero,
    replace,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tablewright.functions.logic import label_by_priority
from tablewright.functions.numbers import parse_decimal, parse_integer
from tablewright.functions.text import (
    clean_text,
    drop_newlines,
    drop_spaces,
    empty_to_null,
    halve_spaces,
    strip,
)
from tablewright.operators.dictionaries import (
    build_dictionary,
    canonicalize,
    override_by_membership,
    find_unknown_keys,
)
from tablewright.operators.joins import flag_key_membership
from tablewright.operators.ranking import filter_latest_per_key
from tablewright.operators.reshape import unpivot_by_entity, transpose_keyed
from tablewright.operators.sheets import (
    FILE_COLUMN,
    drop_subtotals,
    fill_merged_cells,
    get_non_blank_cells,
    select_sheet_region,
    pivot_sheet_rows,
)
from tablewright.plans.reports.paths import filter_by_kind, with_path_columns
from tablewright.runtime import run_concurrently, materialize, resolve_output_dir
from tablewright.sources.sinks import full_refresh, require_columns, write_table
from tablewright.sources.tables import (
    get_lookup_table,
    read_table,
    read_tables,
    table_path,
)

MASTER_FIELDS = (
    *(
        "category",
        "importer",
        "brand",
        "model",
        "former_model",
        "model_group",
        "body_size",
        "body_style",
    ),
    *("fuel", "segment", "cc", "price", "lcv", "commercial_type"),
)

# Sheet layout of each report type.
DOMESTIC_SHEET = 4
DOMESTIC_FIRST_ROW = 7
DOMESTIC_FOOTER_ROWS = 4
DOMESTIC_COLUMNS = {
    "company": 1,
    "category": 4,
    "model": 5,
    "production": 6,
    "domestic": 8,
    "export": 10,
}
IMPORT_SHEET = 1
IMPORT_HEADER_ROW = 4
IMPORT_FOOTER_ROWS = 1
IMPORT_COLUMNS = {"company": 1, "brand": 2, "model": 3, "cc": 4, "price": 5}
IMPORT_MONTH_COLUMNS = {month: month + 6 for month in range(1, 13)}

# Labels of subtotal rows in the model column, and the brand that is reported under its parent company.
SUBTOTAL_SUFFIXES = ("total",)
SUBTOTAL_FRAGMENTS = ("Local build", "OEM import")
SUB_BRAND = "Velmora"

COUNT_COLUMNS = ("production", "domestic", "export")
NAME_COLUMNS = ("company", "brand", "model")
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def clean_master(master: DataFrame) -> DataFrame:
    """Validate the required master columns, collapse double spaces, trim text and fill nulls with `-`."""
    require_columns(master, MASTER_FIELDS)
    cleaned_cols = [
        clean_text(field, halve_spaces, strip).alias(field) for field in MASTER_FIELDS
    ]
    return master.select("entry_id", *cleaned_cols).fillna("-")


def _unknown_names() -> Column:
    entries = [
        when(
            F.col(f"{f}_unknown"), struct(lit(f).alias("field"), F.col(f).alias("name"))
        )
        for f in NAME_COLUMNS
    ]
    return array_compact(array(*entries))


def _with_accepted_flag(rows: DataFrame, strict_fields: tuple[str, ...]) -> DataFrame:
    """Add `accepted`, which is false for every row of a file with an unknown name in any of `strict_fields`."""
    rows = materialize(rows)
    invalid_rows = rows.filter(
        exists("unknown", lambda entry: entry["field"].isin(*strict_fields))
    )
    return flag_key_membership(
        rows, invalid_rows, [FILE_COLUMN], "accepted"
    ).withColumn("accepted", ~F.col("accepted"))


def domestic_rows(cells: DataFrame, lookups: DataFrame) -> DataFrame:
    """Parse domestic reports into model rows with canonical names, an `unknown` name list and an `accepted` flag.

    Former and canonical names are both accepted. The brand is derived from the company, except for
    sub-brand models. A file with any unknown name is rejected.
    """
    sheet = get_non_blank_cells(filter_by_kind(cells, "domestic"), DOMESTIC_SHEET)
    rows = pivot_sheet_rows(
        select_sheet_region(sheet, DOMESTIC_FIRST_ROW, DOMESTIC_FOOTER_ROWS),
        DOMESTIC_COLUMNS,
    )
    rows = drop_subtotals(
        rows, "model", suffixes=SUBTOTAL_SUFFIXES, fragments=SUBTOTAL_FRAGMENTS
    ).withColumns(
        {
            "company": clean_text("company", drop_spaces, empty_to_null),
            "model": clean_text("model", drop_newlines, halve_spaces, strip),
            **{col: zeroifnull(parse_integer(col)) for col in COUNT_COLUMNS},
        }
    )
    rows = fill_merged_cells(rows, "row_no", ["company", "category"], sized_by=sheet)

    master = get_lookup_table(lookups, "master")
    master = master.withColumns(
        {
            name: clean_text(name, halve_spaces, strip)
            for name in ("model", "former_model")
        }
    )
    rows = canonicalize(
        rows, "company", build_dictionary(get_lookup_table(lookups, "company"))
    )
    rows = rows.withColumns({"brand": F.col("company"), "reported": F.col("model")})
    rows = canonicalize(
        rows, "brand", build_dictionary(get_lookup_table(lookups, "brand"))
    )
    rows = canonicalize(
        rows, "model", build_dictionary(master, "former_model", "model")
    )
    sub_brand_models = master.filter(F.col("brand") == SUB_BRAND).selectExpr(
        "model AS reported"
    )
    rows = rows.withColumn("unknown", _unknown_names())
    rows = override_by_membership(
        rows, "brand", SUB_BRAND, "reported", sub_brand_models
    )
    rows = with_path_columns(rows, "territory", "year", "month").select(
        FILE_COLUMN,
        "row_no",
        "territory",
        "year",
        "month",
        "company",
        "brand",
        "category",
        "model",
        *COUNT_COLUMNS,
        "unknown",
    )
    return _with_accepted_flag(rows, NAME_COLUMNS)


def import_rows(cells: DataFrame, lookups: DataFrame) -> DataFrame:
    """Parse registration reports into model rows with monthly columns, an `unknown` name list and an `accepted` flag.

    Only raw names are accepted. A file is rejected for an unknown company or brand, but not for an unknown model.
    """
    sheet = get_non_blank_cells(filter_by_kind(cells, "import"), IMPORT_SHEET)
    month_cols = {f"qty_{month}": col for month, col in IMPORT_MONTH_COLUMNS.items()}
    rows = pivot_sheet_rows(
        select_sheet_region(sheet, IMPORT_HEADER_ROW + 1, IMPORT_FOOTER_ROWS),
        IMPORT_COLUMNS | month_cols,
    )
    cleaned_cols = {name: parse_decimal(name) for name in ("cc", "price", *month_cols)}
    cleaned_cols["company"] = replace("company", lit(" \n "), lit(" "))
    rows = rows.filter("model IS NOT NULL").withColumns(cleaned_cols)

    strict_fields = ("company", "brand")
    for field in strict_fields:
        rows = canonicalize(
            rows,
            field,
            build_dictionary(get_lookup_table(lookups, field), accept_canonical=False),
        )
    rows = flag_key_membership(
        rows,
        clean_master(get_lookup_table(lookups, "master")),
        ["model"],
        "known_model",
    )
    rows = rows.withColumn("model_unknown", ~F.col("known_model")).withColumn(
        "unknown", _unknown_names()
    )
    rows = with_path_columns(
        fill_merged_cells(rows, "row_no", strict_fields, sized_by=sheet),
        "territory",
        "year",
    )
    rows = rows.select(
        FILE_COLUMN,
        "row_no",
        "territory",
        "year",
        *IMPORT_COLUMNS,
        *month_cols,
        "known_model",
        "unknown",
    )
    return _with_accepted_flag(rows, strict_fields)


def get_latest_accepted_rows(rows: DataFrame) -> DataFrame:
    """Filter the output of `domestic_rows` to the latest accepted report for each territory and month."""
    return filter_latest_per_key(
        rows.filter("accepted"), ["territory", "year", "month"], FILE_COLUMN
    )


def count_unknown_names(rows: DataFrame) -> DataFrame:
    """Count rows per file, `field` and unknown name."""
    return (
        rows.select(FILE_COLUMN, inline("unknown"))
        .groupBy(FILE_COLUMN, "field", "name")
        .agg(count("*").alias("n_rows"))
    )


def vehicle_master_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the vehicle master data and run a full refresh of its dimension table."""
    # Read with the file's own schema: the declared schema would silently fill a missing column with nulls.
    master = get_lookup_table(
        spark.read.parquet(table_path(data_dir, "lookups")), "master"
    )
    return full_refresh(
        clean_master(master), f"{resolve_output_dir(spark, out_dir)}/vehicle_master"
    )


def domestic_report_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load domestic reports, write accepted rows partitioned by year and month, and quarantine unknown names."""
    output_dir = resolve_output_dir(spark, out_dir)
    rows = domestic_rows(*read_tables(spark, data_dir, "report_cells", "lookups"))
    accepted_rows = rows.filter("accepted").drop("unknown", "accepted")
    run_concurrently(
        spark,
        lambda: write_table(
            accepted_rows, f"{output_dir}/domestic_reports", ["year", "month"]
        ),
        lambda: write_table(
            count_unknown_names(rows), f"{output_dir}/quarantine/domestic_reports"
        ),
    )
    return rows.drop("unknown")


def build_yearly_summary(rows: DataFrame) -> DataFrame:
    """Sum the latest accepted `domestic_rows` across territories by year, brand and `measure`, pivoted by month."""
    month = try_element_at(lit(list(MONTHS)), nullifzero("month")).alias("month")
    totals = (
        get_latest_accepted_rows(rows)
        .groupBy("year", "brand", month)
        .agg(*[F.sum(col).alias(col) for col in COUNT_COLUMNS])
    )
    return transpose_keyed(totals, "month", MONTHS, ["year", "brand"], "measure")


def vehicle_year_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's production, domestic sales and exports, pivoted by month. Unreported months are null."""
    return build_yearly_summary(
        domestic_rows(*read_tables(spark, data_dir, "report_cells", "lookups"))
    )


def import_report_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all registration reports and unpivot them to one row per model and month.

    Writes the accepted rows, the unknown names from rejected files, and the models missing from the master data.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    cells, lookups = read_tables(spark, data_dir, "report_cells", "lookups")
    rows = import_rows(cells, lookups)
    month_cols = {month: {"qty": f"qty_{month}"} for month in IMPORT_MONTH_COLUMNS}
    monthly_rows = unpivot_by_entity(rows, "month", month_cols, rows.columns).select(
        FILE_COLUMN,
        "row_no",
        "month",
        "territory",
        "year",
        *IMPORT_COLUMNS,
        "qty",
        "known_model",
        "accepted",
    )
    unknown_models = find_unknown_keys(
        rows, "model", clean_master(get_lookup_table(lookups, "master")), by=["brand"]
    )
    accepted_rows = monthly_rows.filter("accepted").drop("accepted")
    run_concurrently(
        spark,
        lambda: write_table(
            accepted_rows, f"{output_dir}/import_reports", ["year"], few_folders=True
        ),
        lambda: write_table(
            count_unknown_names(rows.filter("NOT accepted")),
            f"{output_dir}/quarantine/import_reports",
        ),
        lambda: write_table(unknown_models, f"{output_dir}/models_missing_from_master"),
    )
    return monthly_rows


def report_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each registration report: double if every value parses, otherwise string."""
    sheet = get_non_blank_cells(
        filter_by_kind(read_table(spark, data_dir, "report_cells"), "import"),
        IMPORT_SHEET,
    )
    headers = sheet.filter(F.col("row_no") == IMPORT_HEADER_ROW).selectExpr(
        FILE_COLUMN, "col_no", "cell AS header"
    )
    data_cells = select_sheet_region(
        sheet, IMPORT_HEADER_ROW + 1, IMPORT_FOOTER_ROWS
    ).withColumn("number", parse_decimal("cell"))
    is_unparsed = F.col("number").isNull()
    is_numeric = count_if(is_unparsed) == 0
    column_stats = data_cells.groupBy(FILE_COLUMN, "col_no").agg(
        count("*").alias("n_values"),
        count_if(is_unparsed).alias("n_unparsed"),
        label_by_priority({"double": is_numeric}, "string").alias("column_type"),
        min_by("cell", when(is_unparsed, F.col("row_no"))).alias("first_unparsed"),
        when(is_numeric, F.sum("number")).alias("total"),
    )
    return headers.join(column_stats, [FILE_COLUMN, "col_no"], "right")

"""Helpers for report paths of the form `kind/territory/yyyy/mm/name`.

A resubmitted report has a file name that sorts after the original.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index

from tablewright.operators.joins import semi_join
from tablewright.operators.ranking import deduplicate_by_key
from tablewright.operators.sheets import FILE_COLUMN
from tablewright.sources.files import extract_path_columns

_PATH_PATTERN = r"\A([^/]+)/([^/]+)/([0-9]{4})/([0-9]{2})/[^/]+\z"
_PATH_COLUMN_TYPES = {
    "kind": "string",
    "territory": "string",
    "year": "int",
    "month": "int",
}


def filter_by_kind(cells: DataFrame, kind: str) -> DataFrame:
    """Keep the cells from reports of the given kind whose path matches the expected layout."""
    return cells.filter(
        col(FILE_COLUMN).startswith(f"{kind}/") & col(FILE_COLUMN).rlike(_PATH_PATTERN)
    )


def with_path_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add the requested columns parsed from the file path: any of `kind`, `territory`, `year` and `month`."""
    path_cols = extract_path_columns(FILE_COLUMN, _PATH_PATTERN, _PATH_COLUMN_TYPES)
    return df.withColumns({name: path_cols[name] for name in col_names})


def filter_latest_versions(cells: DataFrame) -> DataFrame:
    """Keep the cells from the latest file in each directory, as ordered by file name."""
    files = (
        cells.select(FILE_COLUMN)
        .distinct()
        .withColumn(
            "folder", substring_index(FILE_COLUMN, "/", len(_PATH_COLUMN_TYPES))
        )
    )
    return semi_join(
        cells, deduplicate_by_key(files, ["folder"], FILE_COLUMN), [FILE_COLUMN]
    )

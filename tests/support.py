"""Helpers for comparing results, building small inputs and running the SQL definitions."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from inspect import signature
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.plans.definitions import list_definition_files, load_sql_definition
from tablewright.runtime import create_local_df, materialize
from tablewright.sources.tables import SCHEMAS, table_path

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a statement in DuckDB with the raw tables of a folder as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
    return connection.sql(sql)


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{round(value, 5):.7g}"))
    return (
        1,
        (
            [_sort_key(part) for part in value]
            if isinstance(value, list | tuple)
            else value
        ),
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Both hold the same rows in any order, floats being equal up to rounding."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _is_close(
            got, wanted, tolerance
        ), f"got {got}\nexpected {wanted}\n({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """The result has the columns, types and rows of the statement."""
    expected = run_sql(sql, data_dir)
    assert result.dtypes == [
        (name, _spark_type(str(kind)))
        for name, kind in zip(expected.columns, expected.types)
    ]
    assert_rows(result, expected.fetchall(), tolerance)


def assert_matches_definition(
    result: DataFrame, name: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """The result equals the SQL definition of that name."""
    assert_matches_sql(result, load_sql_definition(name), data_dir, tolerance)


def write_tables(folder, **tables) -> str:
    """Store raw tables given as lists of tuples, or of dicts whose absent columns are null."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), table_path(folder, name))
    return str(folder)


def make_lookup_rows(**lists) -> list[dict]:
    """Rows of the lookups table from lists of entries, numbered in the order given."""
    entries = [(name, entry) for name, items in lists.items() for entry in items]
    return [
        {"entry_id": number, "list_name": name, name: entry}
        for number, (name, entry) in enumerate(entries)
    ]


def collect_column(df: DataFrame, name: str, *order: str) -> list:
    """The values of a column in the given order."""
    return [row[name] for row in df.orderBy(*(order or [name])).collect()]


def evaluate_expression(
    spark, expression, values: list, data_type: str = "string"
) -> list:
    """The expression for each value, which it reads from the column `v`."""
    rows = create_local_df(spark, enumerate(values), f"at int, v {data_type}")
    return collect_column(rows.withColumn("result", expression), "result", "at")


def pinball_loss(forecast: pd.DataFrame) -> float:
    """The mean quantile loss of `p10`, `p50` and `p90` over the rows that have an `actual`."""
    scored = forecast.dropna(subset="actual")
    errors = {
        level: scored.actual - scored[f"p{round(100 * level)}"]
        for level in (0.1, 0.5, 0.9)
    }
    return np.mean(
        [
            np.maximum(level * error, (level - 1) * error)
            for level, error in errors.items()
        ]
    )


def get_final_plan(df: DataFrame) -> str:
    """Run the query, and return the physical plan that adaptive execution settled on."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark, settings: dict[str, str]):
    """Change session settings for the length of a block."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Run(NamedTuple):
    """A job's result and the folder it wrote to."""

    result: DataFrame
    out: Path

    @property
    def frame(self) -> pd.DataFrame:
        return self.result.toArrow().to_pandas()

    def table(self, name: str) -> pd.DataFrame:
        """A Parquet output, read without Spark."""
        return duckdb.read_parquet(
            f"{self.out}/{name}/**/*.parquet", hive_partitioning=True
        ).df()

    def csv(self, name: str) -> pd.DataFrame:
        """A CSV output as text, read without Spark."""
        files = sorted(self.out.glob(f"{name}/**/*.csv"))
        return pd.concat(
            [pd.read_csv(file, dtype=str, keep_default_na=False) for file in files],
            ignore_index=True,
        )


class ConcurrentJobRunner:
    """Jobs run side by side over one folder of tables. A job's failure is raised when its run is asked for."""

    def __init__(self, spark, data_dir: str, out_root: Path, jobs):
        def run(job) -> Run:
            out = out_root / job.__name__
            options = (
                {"out_dir": str(out)} if "out_dir" in signature(job).parameters else {}
            )
            return Run(materialize(job(spark, data_dir, **options)), out)

        with ThreadPoolExecutor(6) as pool:
            self._futures = {job.__name__: pool.submit(run, job) for job in jobs}

    def __getitem__(self, name: str) -> Run:
        return self._futures[name].result()


def get_table_only_jobs(jobs) -> list:
    """The jobs that need nothing but the folder of the raw tables."""

    def required(job) -> list[str]:
        return [
            name
            for name, parameter in signature(job).parameters.items()
            if parameter.default is parameter.empty
        ]

    return [job for job in jobs if required(job) == ["spark", "data_dir"]]


def get_sql_defined_job_names(jobs) -> list[str]:
    """The names of those of them whose result has an SQL definition."""
    return [
        job.__name__
        for job in get_table_only_jobs(jobs)
        if job.__name__ in list_definition_files()
    ]


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, cols: list[str]
) -> None:
    """Both frames hold the same rows in those columns."""
    assert_rows(
        actual[cols].values.tolist(), expected[cols].values.tolist(), tolerance=1e-6
    )


def mae(actual, predicted) -> float:
    """The mean absolute error."""
    return np.abs(actual - predicted).mean()

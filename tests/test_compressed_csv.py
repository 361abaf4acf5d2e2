"""Tests for compressed CSV exports."""

from tablewright.runtime import create_local_df
from tablewright.sources.files import read_csv
from tablewright.sources.sinks import write_csv
from tests.support import assert_rows


def test_gzip_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [(1, "셔츠"), (2, 'two\n"lines"'), (3, ""), (4, None)]
    schema = "id int, name string"
    write_csv(create_local_df(spark, rows, schema), str(tmp_path), compression="gzip")
    assert {file.suffix for file in tmp_path.glob("part-*")} == {".gz"}
    assert_rows(read_csv(spark, str(tmp_path), schema), rows)

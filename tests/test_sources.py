"""Tests for file readers and table writers."""

import csv
import datetime as dt
import shutil

import pytest
from pyspark.sql.functions import col, raise_error

from tablewright.runtime import create_local_df
from tablewright.sources import bulk_csv, files, sinks, versions
from tablewright.streaming.slices import upsert_by_key
from tests.support import assert_rows, collect_column, configured, get_final_plan


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        "a,b",
        '"q"',
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\\",
        "#x",
        "똠방",
        "\t",
    ]
    rows = [
        (value, 0.1 + 0.2, dt.datetime(2022, 1, 1, 1, 2, 3, 123_456)) for value in texts
    ] + [(None, None, None)]
    df = create_local_df(spark, rows, "text string, number double, time timestamp_ntz")
    sinks.write_csv(df, f"{tmp_path}/export")
    assert_rows(
        files.read_csv(spark, f"{tmp_path}/export", df.schema), rows, tolerance=0
    )


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("utf-8", "똠방é"), ("CP949", "똠방각하"), ("euc-kr", "바람막이")],
)
def test_read_csv_supports_korean_encodings(spark, tmp_path, encoding, name):
    (tmp_path / "items.csv").write_bytes(
        f'id,name\r\n1,"{name}, 2"\r\n'.encode(encoding)
    )
    assert_rows(
        files.read_csv(spark, str(tmp_path), "id int, name string", encoding),
        [(1, f"{name}, 2")],
    )


def test_large_csv_without_multiline_fields_is_split_into_partitions(spark, tmp_path):
    (tmp_path / "items.csv").write_bytes(
        ("id,name\n" + "".join(f"{n},똠방\n" for n in range(5_000))).encode("cp949")
    )
    with configured(
        spark,
        {
            files.LINE_BREAKS_SETTING: "false",
            "spark.sql.files.maxPartitionBytes": "10k",
        },
    ):
        items_df = files.read_csv(spark, str(tmp_path), "id int, name string", "cp949")
        assert items_df.rdd.getNumPartitions() > 1
        assert_rows(items_df, [(n, "똠방") for n in range(5_000)])


@pytest.mark.parametrize(("encoding", "line_end"), [("utf-8", "\n"), ("cp949", "\r\n")])
def test_large_csv_with_multiline_fields_is_split_into_partitions(
    spark, tmp_path, monkeypatch, encoding, line_end
):
    names = ["똠방", "a\nb", 'say "x"\r\n\n', None, "a\rb", " c,d ", "line\n" * 900]
    rows = list(enumerate(names * 5))
    partition_counts = []
    assemble_records = bulk_csv._records
    with open(tmp_path / "items.csv", "w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([("id", "name"), *rows])

    def capture_partition_count(lines_df):
        partition_counts.append(lines_df.rdd.getNumPartitions())
        return assemble_records(lines_df)

    monkeypatch.setattr(bulk_csv, "_records", capture_partition_count)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        assert_rows(
            bulk_csv.read_bulk_csv(
                spark, str(tmp_path), "id int, name string", encoding
            ),
            rows,
        )
    assert partition_counts[0] > 5
    with pytest.raises(Exception, match="CSV header does not conform"):
        bulk_csv.read_bulk_csv(
            spark, str(tmp_path), "name string, id int", encoding
        ).collect()


def test_read_csv_raises_on_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "items.csv").write_text("name,id\nx,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        files.read_csv(spark, str(tmp_path), "id string, name string").collect()


def test_read_matching_csv_reads_only_files_matching_all_tokens(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    for name, content in {
        "deep/a 1+_raw.csv": "n\n1\n",
        "raw_a 1+.csv": "n\n2\n",
        "raw_b.csv": "other,layout\nx,y\n",
    }.items():
        (tmp_path / name).write_text(content)
    assert collect_column(
        files.read_matching_csv(spark, str(tmp_path), ["raw", "a 1+"], "n int"), "n"
    ) == [1, 2]


def test_list_files_returns_relative_paths_and_prunes_unused_content_column(
    spark, tmp_path
):
    (tmp_path / "set one/train").mkdir(parents=True)
    (tmp_path / "set one/train/a (copy).txt").write_text("0 0.5")
    listing_df = files.list_files(spark, str(tmp_path))
    assert_rows(
        listing_df.select("path", "body"), [("set one/train/a (copy).txt", "0 0.5")]
    )
    assert (
        "content"
        not in get_final_plan(listing_df.select("path")).partition("ReadSchema")[2]
    )


def test_jsonl_and_text_outputs_are_partitioned_by_column(spark, tmp_path):
    df = create_local_df(
        spark, [('say "é"', "007"), ("b", "x=y")], "line string, job string"
    )
    sinks.write_jsonl(df, f"{tmp_path}/json", ["job"])
    sinks.write_text(df, f"{tmp_path}/text", ["job"])
    assert_rows(files.read_jsonl(spark, f"{tmp_path}/json", df.schema), df)
    assert [file.read_text() for file in tmp_path.glob("text/job=007/*.txt")] == [
        'say "é"\n'
    ]


def test_read_trailing_partitions_prunes_months_outside_window(spark, tmp_path):
    days = [
        dt.date(2021, 11, 30),
        dt.date(2021, 12, 1),
        dt.date(2022, 12, 31),
        dt.date(2023, 1, 1),
    ]
    sinks.write_date_partitions(
        create_local_df(spark, zip(days), "d date"), str(tmp_path / "t"), "d"
    )
    for out_of_range_file in tmp_path.glob("t/year=2023/*/*.parquet"):
        out_of_range_file.write_bytes(b"made unreadable for the test")
    assert (
        collect_column(
            files.read_trailing_partitions(
                spark, str(tmp_path / "t"), "d date", "2022-12", 365
            ),
            "d",
        )
        == days[1:3]
    )


def test_write_table_splits_skewed_partition_across_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 400_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS a", "id AS b", "if(id % 3 = 0, 0, id % 5) AS part"
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        assert (
            sinks.write_table(skewed_df, str(tmp_path / "t"), ["part"]).count()
            == 400_000
        )
    assert len(list(tmp_path.glob("t/part=0/*.parquet"))) > 1


def test_reads_latest_committed_snapshot(spark, tmp_path):
    root = str(tmp_path / "snapshots")
    with pytest.raises(FileNotFoundError, match="No finished version"):
        versions.latest_version(spark, root)
    for version, row_count in [("v2", 2), ("v1", 1)]:
        versions.write_snapshot(spark.range(row_count), root, version)
    with pytest.raises(InterruptedError), versions.publishing(
        spark, root, "v3"
    ) as version_dir:
        sinks.write_table(spark.range(3), f"{version_dir}/part")
        raise InterruptedError
    assert versions.latest_version(spark, root) == "v2"
    assert versions.read_latest_snapshot(spark, root).count() == 2


def test_failed_full_refresh_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path / "dimension")
    sinks.full_refresh(spark.range(5), path)
    stored_df = sinks.full_refresh(spark.range(2), path)
    with pytest.raises(Exception, match="bad row"):
        sinks.full_refresh(
            spark.range(2).select(raise_error("bad row").cast("bigint").alias("id")),
            path,
        )
    assert collect_column(stored_df, "id") == [0, 1]


def test_replace_where_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    path = str(tmp_path / "t")
    schema = "day int, tag string, month int"
    sinks.write_table(
        create_local_df(
            spark,
            [
                (1, "real", 1),
                (2, "plan", 1),
                (3, None, 1),
                (1, "real", 2),
                (1, "real", None),
            ],
            schema,
        ),
        path,
        ["month"],
    )
    unaffected_files = set(tmp_path.glob("t/month=2/*"))
    for _ in range(2):
        sinks.replace_where(
            create_local_df(spark, [(9, "real", 1), (9, "real", None)], schema),
            path,
            ["month"],
            col("tag") == "real",
        )
    assert_rows(
        sinks.read_parquet_or_empty(spark, path, schema),
        [
            (9, "real", 1),
            (2, "plan", 1),
            (3, None, 1),
            (1, "real", 2),
            (9, "real", None),
        ],
    )
    assert set(tmp_path.glob("t/month=2/*")) == unaffected_files


def test_upsert_keeps_highest_version_regardless_of_arrival_order(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "key string, version int, month int"
    batches = (
        [("a", 2, 1), ("a", 2, 1), ("b", 1, 1)],
        [("a", 1, 1), ("b", 3, 1)],
        [("a", 2, 1), ("a", 2, 1), ("b", 2, 1)],
    )
    for batch in batches:
        upsert_by_key(
            create_local_df(spark, batch, schema), path, ["month"], ["key"], "version"
        )
    assert_rows(
        sinks.read_parquet_or_empty(spark, path, schema),
        [("a", 2, 1), ("a", 2, 1), ("b", 3, 1)],
    )


def test_upsert_recovers_from_interrupted_partition_swap_without_data_loss(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "t")
    schema = "key string, version int, month int"

    def upsert_rows(*rows):
        upsert_by_key(
            create_local_df(spark, rows, schema), path, ["month"], ["key"], "version"
        )

    def delete_partition_and_fail(*_):
        monkeypatch.undo()
        shutil.rmtree(tmp_path / "t/month=1")
        raise InterruptedError

    upsert_rows(("a", 1, 1), ("b", 1, 1), ("c", 1, 2))
    monkeypatch.setattr(sinks, "_swap_in", delete_partition_and_fail)
    with pytest.raises(InterruptedError):
        upsert_rows(("a", 2, 1))
    for row in [("a", 2, 1), ("b", 3, 1), ("c", 2, 2)]:
        upsert_rows(row)
        assert sinks.read_parquet_or_empty(spark, path, schema).count() == 3
    assert_rows(
        sinks.read_parquet_or_empty(spark, path, schema),
        [("a", 2, 1), ("b", 3, 1), ("c", 2, 2)],
    )


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            sinks.write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"

import gzip
import hashlib
import io
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException

from tablewright.llm.jobs import PAGE_CAPTURES_SQL, page_captures
from tablewright.llm.warc import archive_pages, list_captures, read_warc
from tablewright.llm.warc.records import (
    CorruptArchiveError,
    format_record,
    gzip_member,
    read_records,
)
from tablewright.runtime import create_local_df
from tests.llm.support import random_prose
from tests.support import assert_rows, collect_column, get_final_plan, run_sql

RECORDS = [
    format_record({"WARC-Type": "warcinfo"}, b"software: test"),
    format_record(
        {"WARC-Type": "request", "WARC-Target-URI": "http://a.example/"},
        random_prose(1, 3000).encode(),
    ),
    format_record(
        {
            "warc-type": "response",
            "WARC-Target-URI": "http://b.example/",
            "Content-Type": "application/http",
        },
        b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\nWARC/1.1\r\n",
    ),
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "one gzip stream": gzip.compress(b"".join(RECORDS)),
    "gzip members": b"".join(map(gzip.compress, RECORDS)),
    "sized members": b"".join(map(gzip_member, RECORDS)),
}


def make_pages_df(spark, rows):
    return create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).selectExpr("*", "1 digest", "2 first_id")


def read_responses(data: bytes) -> list[bytes]:
    return [
        block
        for _, block in read_records(
            io.BytesIO(data), lambda headers: headers["warc-type"] == "response", True
        )
    ]


def test_page_captures_match_reference_sql(spark, data_dir):
    assert_rows(
        page_captures(spark, data_dir), run_sql(PAGE_CAPTURES_SQL, data_dir).fetchall()
    )


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    shared_html = "é" * 50
    small_html = "x" * 99
    large_html = "\r\n\r\nWARC/1.1\r\n😀\0" * 200_000
    rows = [
        (5, "u", shared_html),
        (3, None, shared_html),
        (3, None, shared_html),
        (None, "u", shared_html),
        (6, "a\r\nb: c", small_html),
    ]
    rows += [(7, "u", small_html), (8, "u", None), (9, "", ""), (-1, "u", large_html)]
    archive_dir = tmp_path / "with space"
    archive_pages(make_pages_df(spark, rows), str(archive_dir), maxFileBytes=600)

    def build_expected_capture(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == shared_html and page_id != 3
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *(("revisit", 3) if is_revisit else ("response", None)),
        )

    assert_rows(
        list_captures(spark, str(archive_dir)),
        [build_expected_capture(*row) for row in rows],
    )
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.iterdir()
    ]
    assert (
        len(file_contents) > 2
        and b"".join(file_contents).count(shared_html.encode()) == 2
        and b"a%0D%0Ab: c" in b"".join(file_contents)
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(make_pages_df(spark, []), str(tmp_path / "none"))
    assert list_captures(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_each_layout_and_detects_truncation(layout):
    assert read_responses(LAYOUTS[layout]) == [
        b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\nWARC/1.1\r\n"
    ]
    with pytest.raises(CorruptArchiveError):
        read_responses(LAYOUTS[layout][:-20])


def test_filtered_out_payloads_are_not_decompressed():
    # Corrupt the request payload so the read fails only if that payload is decompressed.
    corrupted = bytearray(LAYOUTS["sized members"])
    corrupted[5000:5100] = bytes(100)
    assert len(read_responses(bytes(corrupted))) == 1
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(corrupted), lambda headers: True, True))


def test_header_filters_are_pushed_down_and_files_map_to_partitions(spark, tmp_path):
    for i, data in enumerate(LAYOUTS.values()):
        (tmp_path / f"{i}.warc{'.gz' * bool(i)}").write_bytes(data)
    (tmp_path / "unfinished.warc.open").write_bytes(b"not a record")
    cases = {
        "record_type IN ('request', 'warcinfo') AND content_length < 100": "warcinfo",
        "NOT startswith(target_uri, 'http://a')": "response",
        "target_uri IS NULL": "warcinfo",
    }
    for predicate, expected_type in cases.items():
        filtered_df = read_warc(spark, str(tmp_path), where=predicate)
        assert collect_column(filtered_df, "record_type") == [expected_type] * 4
        assert not re.search(
            "Filter .*(record_type|content_length|target_uri)",
            get_final_plan(filtered_df),
        )

    records_df = read_warc(spark, str(tmp_path), maxPartitionBytes=1)
    union_df = records_df.filter("record_type = 'request'").union(
        records_df.filter("startswith(payload, X'626F6479')")
    )
    assert collect_column(union_df, "record_type") == ["request"] * 4 + ["response"] * 4
    assert records_df.rdd.getNumPartitions() == 4 and records_df.count() == 12


@pytest.mark.parametrize("layout", LAYOUTS)
def test_records_are_read_exactly_once_for_any_split_offset(layout):
    def read_blocks(start: int, stop: int) -> list[bytes]:
        return [
            block
            for _, block in read_records(
                io.BytesIO(data), lambda headers: True, True, start, stop
            )
        ]

    data = LAYOUTS[layout]
    all_blocks = read_blocks(0, len(data))
    for offset in [*range(200), len(data) // 2, *range(len(data) - 300, len(data) + 1)]:
        assert (
            read_blocks(0, offset) + read_blocks(offset, len(data)) == all_blocks
            and len(all_blocks) == 3
        )


def test_split_before_record_nested_in_payload_raises():
    nested = format_record({"WARC-Type": "resource"}, LAYOUTS["plain"])
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(nested), lambda headers: False, False, 0, 500))


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_large_archive_is_split_across_partitions(spark, tmp_path, pack):
    records = [
        format_record(
            {"WARC-Type": "resource", "WARC-Page-ID": n}, random_prose(n, 50).encode()
        )
        for n in range(400)
    ]
    file_size = (tmp_path / "large").write_bytes(b"".join(map(pack, records)))
    records_df = read_warc(
        spark,
        str(tmp_path / "large"),
        "page_id long",
        splitBytes=file_size // 6,
        minPartitions=6,
    )
    assert collect_column(records_df, "page_id") == list(range(400))
    assert records_df.selectExpr("spark_partition_id()").distinct().count() == 6


def test_archive_round_trips_from_worker_thread(spark, tmp_path):
    def round_trip() -> int:
        archive_pages(make_pages_df(spark, [(1, "u", "text")]), str(tmp_path))
        return list_captures(spark, str(tmp_path)).count()

    with ThreadPoolExecutor(1) as pool:
        assert pool.submit(round_trip).result() == 1


def test_corrupt_archive_raises_unless_ignore_damage_is_set(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(LAYOUTS["plain"][:-20])
    assert read_warc(spark, str(tmp_path / "cut.warc"), ignoreDamage=True).count() == 2
    with pytest.raises(PySparkException, match="cut.warc"):
        read_warc(spark, str(tmp_path)).collect()

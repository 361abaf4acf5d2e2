"""The `warc` data source, built on Spark's Python data source API."""

import io
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from tablewright.llm.warc.records import (
    CorruptArchiveError,
    field_name,
    format_record,
    gzip_member,
    extract_payload,
    read_records,
)
from tablewright.sources.files import get_file_system, hadoop_path

SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, refers_to string, payload_digest string, "
    "content_type string, content_length long, headers map<string, string>, file string, payload binary"
)
SUFFIXES = (".warc", ".warc.gz")
FILE_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_BODY_COLUMNS = {"block", "payload"}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_NULL_TESTS = {
    datasource.IsNull: lambda value, _: value is None,
    datasource.IsNotNull: lambda value, _: value is not None,
    datasource.EqualNullSafe: operator.eq,
}


def _evaluate_filter(
    condition: datasource.Filter, get_value: Callable[[str], object]
) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, get_value)
        return None if child_result is None else not child_result
    value = get_value(condition.attribute[0])
    operand = getattr(condition, "value", None)
    if type(condition) in _NULL_TESTS:
        return _NULL_TESTS[type(condition)](value, operand)
    return (
        None
        if value is None or operand is None
        else _COMPARISONS[type(condition)](value, operand)
    )


class ArchiveSplit(NamedTuple):
    """A byte range of an archive, covering the records that start within it."""

    path: str
    start: int
    stop: int

    @property
    def size(self) -> int:
        return self.stop - self.start


class WarcReader(datasource.DataSourceReader):
    """Packs archives into partitions and filters records by header before reading their blocks."""

    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self.schema = schema
        self.options = options
        self.conditions = []
        self.ignore_damage = options.get("ignoreDamage", "false").lower() == "true"
        self.field_names = {
            column: field_name(column).lower() for column in schema.names
        }
        self.numbers = {
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        }

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down supported filters on header columns and yield the rest for Spark to evaluate."""
        for condition in filters:
            base_filter = (
                condition.child if isinstance(condition, datasource.Not) else condition
            )
            is_supported = (
                type(base_filter) in _COMPARISONS or type(base_filter) in _NULL_TESTS
            )
            if (
                is_supported
                and len(base_filter.attribute) == 1
                and base_filter.attribute[0] not in {*_BODY_COLUMNS, "headers"}
            ):
                self.conditions.append(condition)
            else:
                yield condition

    def _sections(self, file: fs.FileInfo) -> list[ArchiveSplit]:
        # A bad split boundary surfaces as a corruption error, so don't split files when those errors are ignored.
        num_splits = (
            1
            if self.ignore_damage
            else max(1, file.size // int(self.options.get("splitBytes", FILE_BYTES)))
        )
        return [
            ArchiveSplit(file.path, *bounds)
            for bounds in pairwise(
                file.size * i // num_splits for i in range(num_splits + 1)
            )
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack small archives and splits of large ones into partitions of roughly equal size."""
        filesystem, root = fs.FileSystem.from_uri(self.options["path"])
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith(SUFFIXES)
            ]
        bytes_per_partition = sum(file.size for file in files) / int(
            self.options.get("minPartitions", 1)
        )
        target_bytes = min(
            int(self.options.get("maxPartitionBytes", FILE_BYTES)), bytes_per_partition
        )
        bins, bin_bytes = [[]], 0
        for split in sorted(
            chain.from_iterable(map(self._sections, files)), key=lambda s: (-s.size, s)
        ):
            if bins[-1] and bin_bytes + split.size > target_bytes:
                bins.append([])
                bin_bytes = 0
            bins[-1].append(split)
            bin_bytes += split.size
        return [datasource.InputPartition(splits) for splits in bins]

    def _value(
        self, column: str, path: str, fields: dict[str, str], block: bytes = b""
    ):
        if column in _BODY_COLUMNS:
            return block if column == "block" else extract_payload(fields, block)
        if column in ("file", "headers"):
            return path if column == "file" else fields
        value = fields.get(self.field_names[column])
        if value is None or column not in self.numbers:
            return value
        return int(value) if value.removeprefix("-").isdecimal() else None

    def _rows(
        self, filesystem: fs.FileSystem, split: ArchiveSplit
    ) -> Iterator[tuple[dict, int]]:
        path = split.path
        with_blocks = bool(_BODY_COLUMNS & set(self.schema.names))

        def matches_filters(fields: dict[str, str]) -> bool:
            return all(
                _evaluate_filter(
                    condition, lambda column: self._value(column, path, fields)
                )
                for condition in self.conditions
            )

        with io.BufferedReader(filesystem.open_input_file(path), 1 << 16) as file:
            try:
                for fields, block in read_records(
                    file, matches_filters, with_blocks, split.start, split.stop
                ):
                    yield {
                        column: self._value(column, path, fields, block)
                        for column in self.schema.names
                    }, len(block)
            except CorruptArchiveError as error:
                if not self.ignore_damage:
                    raise CorruptArchiveError(f"{path}: {error}") from error

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's matching records as Arrow batches of bounded size."""
        filesystem = fs.FileSystem.from_uri(self.options["path"])[0]
        schema = to_arrow_schema(self.schema)
        rows, buffered_bytes = [], 0
        for row, size in chain.from_iterable(
            self._rows(filesystem, split) for split in partition.value
        ):
            rows.append(row)
            buffered_bytes += size
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """The final paths that a task's archives are renamed to when the job commits."""

    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Stages output in `.open` files, which readers ignore, and renames those of successful task attempts on commit."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.room = int(options.get("maxFileBytes", FILE_BYTES))
        self.compressed = options.get("compression", "gzip") == "gzip"

    def _records(self, batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            field_names = {column: field_name(column) for column in batch.schema.names}
            for start in range(0, batch.num_rows, 64):
                for row in batch.slice(start, 64).to_pylist():
                    block = row.pop("block") or b""
                    record = format_record(
                        {field_names[column]: value for column, value in row.items()},
                        block,
                    )
                    yield gzip_member(record) if self.compressed else record

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        """Write the task's rows, rolling over to a new archive once `maxFileBytes` is reached."""
        filesystem, root = fs.FileSystem.from_uri(self.path)
        filesystem.create_dir(root)
        records, paths = self._records(iterator), []
        for first_record in records:
            paths.append(f"{root}/part-{uuid.uuid4().hex}{SUFFIXES[self.compressed]}")
            with filesystem.open_output_stream(
                f"{paths[-1]}.open", compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.room and (record := next(records, None)):
                    bytes_written += file.write(record)
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        """Rename the staged archives to their final paths."""
        filesystem, root = fs.FileSystem.from_uri(self.path)
        filesystem.create_dir(root)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.move(f"{path}.open", path)


class WarcDataSource(datasource.DataSource):
    """Implements `format("warc")` for any file system that pyarrow supports. See `read_warc` and `write_warc`.

    When calling `load` directly, call it once per filter: Spark reuses the reader and its pushed filters (see `read_warc`).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never replaced. Append to the folder, or write to a new one."
            )
        if missing := {"record_type", "record_id", "date", "block"} - set(schema.names):
            raise ValueError(f"A WARC record needs the columns {sorted(missing)}.")
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Register `format("warc")` with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python data sources through the active session, which is unset in threads that did not create it.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that pyarrow and Spark resolve the path to the same location."""
    return (
        get_file_system(spark, path)
        .makeQualified(hadoop_path(spark, path))
        .toUri()
        .toASCIIString()
    )


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = SCHEMA,
    where: Column | str = "true",
    **options: object,
) -> DataFrame:
    """Read one row per record matching `where` from an archive, or all `.warc` and `.warc.gz` files under a directory.

    `schema` selects the columns. `block` is the record's content, `payload` is the content without HTTP headers,
    `headers` is a map of all header fields and `file` is the archive path. Any other column reads a header field
    (e.g. `ip_address` for `WARC-IP-Address`) as a string or integer, and is null if the field is missing. Filters in
    `where` on those fields are pushed down and evaluated before the block is read. Blocks are skipped entirely unless
    `block` or `payload` is selected. A directory with no archives returns an empty DataFrame.

    Options: `maxPartitionBytes`; `splitBytes`, the minimum split size for large archives; and `ignoreDamage`, which
    disables splitting and keeps the records before any corruption instead of failing. An archive with nested archives
    as payloads may be reported as corrupt when split; raise `splitBytes` to its file size to avoid this.
    """
    register_warc(spark)
    options = {"minPartitions": spark.sparkContext.defaultParallelism, **options}
    records = (
        spark.read.format("warc")
        .schema(schema)
        .options(**options)
        .load(_qualify_path(spark, path))
    )
    # Spark 4.1 keeps one reader per load, so a filter pushed down for one query would apply to all uses of the DataFrame.
    # The optimizer does not push later filters past a non-deterministic one, which makes the result safe to reuse.
    return records.where(where).where(spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append WARC archives to a directory, writing one record per row.

    `block` is the content, written as empty if null. Every other column is a header field, named as in `read_warc` and
    omitted if null. Options: `maxFileBytes`, and `compression`, either `gzip` (one member per record) or `none`.
    """
    register_warc(records.sparkSession)
    records.write.format("warc").mode("append").options(**options).save(
        _qualify_path(records.sparkSession, path)
    )

"""A Spark data source for web archives (WARC 1.1), and an archiver that deduplicates payloads."""

from tablewright.llm.warc.archive import archive_pages, list_captures
from tablewright.llm.warc.source import (
    WarcDataSource,
    read_warc,
    register_warc,
    write_warc,
)

__all__ = [
    "WarcDataSource",
    "archive_pages",
    "list_captures",
    "read_warc",
    "register_warc",
    "write_warc",
]

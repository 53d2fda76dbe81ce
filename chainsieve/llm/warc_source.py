"""The ``warc`` data source for reading and appending to web archives, with one row per record.

Read options: ``partitionBytes`` (target input size per task) and ``payloads=false`` (read headers only).
Write options: ``compression`` (``gzip`` or ``none``) and ``fileBytes`` (size at which a task rolls over to a new file).

Spark shares pushed-down filters across all uses of one ``load()``. Call ``load()`` once per filter, or use ``read_warc``.
Files are opened with Arrow's filesystems and credentials, not Hadoop's.
"""

import io
import operator
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from chainsieve.llm.warc_records import (
    MalformedArchiveError,
    WarcRecord,
    serialize_record,
    read_records,
)

# Maps each string column to the WARC header it holds.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(HEADER_COLUMNS, pa.string())
    | {
        "content_length": pa.int64(),
        "date": pa.timestamp("us", "UTC"),
        "other_headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)

_SUFFIXES = (".warc", ".warc.gz")
_BATCH_BYTES = 1 << 22
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")
_FILTER_OPERATORS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


class WarcSource(source.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only ever appended to")
        return WarcWriter(self.options)


class WarcReader(source.DataSourceReader):
    """Assigns whole files to partitions and applies pushed-down header filters before reading a record's block."""

    def __init__(self, options: Mapping[str, str]):
        self.path = options["path"]
        self.partition_bytes = int(options.get("partitionBytes", 1 << 25))
        self.with_payloads = options.get("payloads", "true").lower() == "true"
        self.conditions: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self.conditions = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[source.InputPartition]:
        filesystem, path = _resolve_filesystem(self.path)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith(_SUFFIXES)
            ]
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if group_bytes and group_bytes + file.size > self.partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [source.InputPartition(paths) for paths in file_groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, estimated_bytes = [], 0
        for row in chain.from_iterable(map(self._rows_of, partition.value)):
            rows.append(row)
            estimated_bytes += 1024 + len(row.get("payload", b""))
            if estimated_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, estimated_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    def _rows_of(self, path: str) -> Iterator[dict]:
        try:
            with _resolve_filesystem(self.path)[0].open_input_file(path) as file:
                for record in read_records(io.BufferedReader(file, 1 << 18)):
                    row = {
                        column: record.headers.pop(name.lower(), None)
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row["content_length"] = int(record.headers.pop("content-length"))
                    row["date"] = _parse_date(record.headers.pop("warc-date", ""))
                    if all(
                        _evaluate_filter(condition, row)
                        for condition in self.conditions
                    ):
                        yield row | self._rest_of(record, row["content_type"]) | {
                            "file": path
                        }
        except (MalformedArchiveError, EOFError, zlib.error) as error:
            raise MalformedArchiveError(f"{path}: {error}") from error

    def _rest_of(self, record: WarcRecord, content_type: str | None) -> dict:
        fields = {"other_headers": list(record.headers.items())}
        if not self.with_payloads:
            return fields
        block = record.block()
        if not (content_type or "").lower().startswith("application/http"):
            return fields | {"payload": block}
        headers_end = _END_OF_HTTP_HEADERS.search(block).end()
        return fields | {
            "http_headers": block[:headers_end],
            "payload": block[headers_end:],
        }


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    paths: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes temporary ``.open`` files and drops the suffix only for task attempts that Spark commits.

    Any remaining temporary files from this write are deleted on both commit and abort.
    """

    def __init__(self, options: Mapping[str, str]):
        self.path = options["path"]
        self.write_id = uuid.uuid4().hex
        self.file_bytes = int(options.get("fileBytes", 1 << 28))
        self.level, self.suffix = {"gzip": (3, ".warc.gz"), "none": (None, ".warc")}[
            options.get("compression", "gzip")
        ]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        (filesystem, output_dir), paths = _resolve_filesystem(self.path), []
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._record(row) for chunk in chunks for row in chunk.to_pylist())
        for first_record in records:
            filesystem.create_dir(output_dir)
            paths.append(
                f"{output_dir}/{self.write_id}-{uuid.uuid4().hex}{self.suffix}"
            )
            with filesystem.open_output_stream(
                f"{paths[-1]}.open", compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, _ = _resolve_filesystem(self.path)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(f"{path}.open", path)
        self._remove_unfinished()

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        self._remove_unfinished()

    def _remove_unfinished(self) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        for file in filesystem.get_file_info(fs.FileSelector(output_dir)):
            if file.base_name.startswith(self.write_id) and file.extension == "open":
                filesystem.delete_file(file.path)

    def _record(self, row: dict) -> bytes:
        """Serialize a row with any subset of the reader's columns, using defaults for missing mandatory headers."""
        headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        headers["WARC-Type"] = headers["WARC-Type"] or "resource"
        headers["WARC-Record-ID"] = (
            headers["WARC-Record-ID"] or f"<urn:uuid:{uuid.uuid4()}>"
        )
        headers["WARC-Date"] = (
            (row.get("date") or datetime.now(UTC))
            .astimezone(UTC)
            .isoformat()
            .replace("+00:00", "Z")
        )
        reserved_names = {name.lower() for name in headers} | {"content-length"}
        headers |= {
            name: value
            for name, value in row.get("other_headers") or ()
            if name.lower() not in reserved_names
        }
        return serialize_record(
            headers,
            (row.get("http_headers") or b"") + (row.get("payload") or b""),
            self.level,
        )


def _is_header_filter(condition: source.Filter) -> bool:
    if isinstance(condition, source.Not):
        return _is_header_filter(condition.child)
    supported_types = (*_FILTER_OPERATORS, source.In, source.IsNull, source.IsNotNull)
    return isinstance(condition, supported_types) and condition.attribute[0] in (
        *HEADER_COLUMNS,
        "content_length",
        "date",
    )


def _evaluate_filter(condition: source.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(condition, source.Not):
        return (
            None
            if (child_result := _evaluate_filter(condition.child, row)) is None
            else not child_result
        )
    value = row[condition.attribute[0]]
    if isinstance(condition, source.IsNull | source.IsNotNull):
        return (value is None) == isinstance(condition, source.IsNull)
    if value is None or condition.value is None:
        return None
    if isinstance(condition, source.In):
        return value in condition.value or (None if None in condition.value else False)
    return _FILTER_OPERATORS[type(condition)](value, condition.value)


def _parse_date(text: str) -> datetime | None:
    try:
        date = datetime.fromisoformat(text)
    except ValueError:
        return None
    return date if date.tzinfo else date.replace(tzinfo=UTC)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    if "://" not in path or path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))

"""Write pages to WARC archives and read archives in byte-range splits.

Each record in a `.warc.gz` file is a separate gzip member, which makes the file splittable. A task
scans its split for the gzip magic bytes and accepts a candidate only if it decompresses to a
complete WARC record. It reads every record that starts in its split, even if it ends beyond it.

Tasks open files through `pyarrow.fs`, so mounted directories, HDFS, S3 and GCS are supported.
"""

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    sha1,
    sha2,
    struct,
    substring_index,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from racklens import files
from racklens.llm.tasks import BLOCK_BYTES, Batches, map_batches
from racklens.operators.bounded import broadcast_if_small
from racklens.operators.joins import salted_join
from racklens.operators.rows import keep_first
from racklens.scratch import materialize, materialize_observed

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "range_start": pa.int64(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 20

# Maximum size of a stored (uncompressed) DEFLATE block.
_STORED_BLOCK_BYTES = 65_535

# Minimum and maximum default split size. Smaller splits are not worth the task overhead, and larger
# ones are slow to decompress. Within these bounds, aim for a few splits per core.
_SPLIT_BYTES = (128 << 10, 32 << 20)
_SPLITS_PER_CORE = 4

# Writer metadata, in write order: start marker, file manifest, and completion marker with totals.
_STARTED = "_started"
_FILE_LIST = "_files"
_COMPLETE = "_complete.json"


@dataclass(frozen=True)
class Record:
    """A WARC record and the byte range of its gzip member. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class WarcReader:
    """Reads WARC records from an open file, starting at any byte offset."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_offset = b"", 0

    def owned_records(
        self, start: int, end: int, skip_damaged: bool
    ) -> Iterator[Record]:
        """Yield the records that start in `[start, end)`."""
        offset = self._entry_point(start, end)
        while offset < self._size:
            record = self._record_at(offset)
            if not record and not skip_damaged:
                raise ValueError(f"no WARC record at byte {offset}")
            record = record or self._next_record(offset + 1, end)
            if not record or record.offset >= end:
                return
            if record.offset >= start:
                yield record
            offset = record.end

    def _entry_point(self, start: int, end: int) -> int:
        """Find a top-level record boundary at or before the first record of the split.

        A payload may be a nested archive whose members are stored verbatim and look like top-level
        records. A run of such false positives cannot be longer than a stored block or reach the
        end of the file. If the first candidate's run ends before either happens, the search is
        retried from an earlier offset.
        """
        step = _STORED_BLOCK_BYTES
        while start > 0:
            first = record = self._next_record(start, end)
            if not first:
                return self._size
            while record:
                if (
                    record.end == self._size
                    or record.end - first.offset > _STORED_BLOCK_BYTES
                ):
                    return first.offset
                record = self._record_at(record.end)
            start, step = start - step, step * 2
        return 0

    def _next_record(self, start: int, end: int) -> Record | None:
        """Return the first valid record that starts in `[start, end)`, or None."""
        for offset in range(start, min(end, self._size), _READ_BYTES):
            chunk = self._read(
                offset, min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            for candidate in re.finditer(_GZIP_MAGIC, chunk):
                if record := self._record_at(offset + candidate.start()):
                    return record
        return None

    def _record_at(self, offset: int) -> Record | None:
        """Parse the record at `offset`; return None on an invalid checksum, header or length."""
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            chunk = self._read(end, _READ_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
            end += len(chunk) - len(decompressor.unused_data)
        head, _, body = bytes(content).partition(_BLANK_LINE)
        lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[
            1:
        ]
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip() for name, _, value in fields}
        length = headers.get("content-length", "")
        if not (
            _VERSION_LINE.match(head) and "warc-type" in headers and length.isdecimal()
        ):
            return None
        block = body[: int(length)]
        trailer = body[int(length) :]
        return Record(offset, end, headers, block) if trailer == _BLANK_LINE else None

    def _read(self, offset: int, length: int) -> bytes:
        position = offset - self._buffer_offset
        length = min(length, self._size - offset)
        if position < 0 or position + length > len(self._buffer):
            self._buffer = self._file.read_at(
                min(_BUFFER_BYTES, self._size - offset), offset
            )
            self._buffer_offset, position = offset, 0
        return self._buffer[position : position + length]


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return the count.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the row with the highest id becomes a response and the rest become revisits that
    reference it. Only digests are grouped, so no HTML is shuffled as long as the revisit keys are
    small enough to broadcast.

    Each task writes one hidden temporary file and renames it on completion, so a retried task
    overwrites its output rather than duplicating it. The manifest is committed last, and
    `read_warc` rejects the folder until then. Raises `FileExistsError` if the folder is not empty.

    Null HTML is written as an empty payload and a null URL as `about:blank`. A null id sorts lowest
    and is omitted from the record. Rows with the same id and payload get the same record type.
    Other columns are ignored, and empty input produces no archive files.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.write_text_atomically(spark, folder, _STARTED, "")
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"n_bytes": F.length("payload"), "content": unhex(sha2("payload", 256))}
    )
    candidates = hashed_pages.where(col("n_bytes") >= min_revisit_bytes)
    digests = materialize(
        candidates.withColumn("sha1", unhex(sha1("payload"))).drop("payload")
    )
    originals = (
        digests.groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("n_rows"),
        )
        .where("n_rows > 1")
    )
    duplicates = salted_join(digests, originals, ["content"])
    revisits = materialize(duplicates.where("NOT (page_id <=> original.page_id)"))

    join_key = struct("page_id", "content")
    revisit_keys = broadcast_if_small(revisits.select(join_key.alias("revisit")))
    responses = hashed_pages.join(revisit_keys, join_key == col("revisit"), "anti")
    records = responses.unionByName(revisits, allowMissingColumns=True)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_file, files.qualify_path(spark, folder), timestamp)
    manifest = map_batches(
        records, write_partition, "name string, length long, n_records long"
    )
    n_records = coalesce(F.sum("n_records"), lit(0)).alias("n_records")
    metrics = (count("*").alias("n_files"), n_records)
    path = f"{folder}/{_FILE_LIST}"
    _, totals = materialize_observed(
        manifest.hint("rebalance"), *metrics, path=f"{path}/rows"
    )
    files.write_text_atomically(spark, folder, _COMPLETE, json.dumps(totals))
    return totals["n_records"]


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int | None = None,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the `.warc.gz` files at `path` into one `RECORD_SCHEMA` row per record.

    Each task reads `split_bytes` of one file. The default size keeps all cores busy, and the size
    does not affect which records are returned. `range_start` is the start offset of the record's
    split, and `payload_digest` is the base32 SHA-1 of the payload as read. An empty folder or file
    yields no rows.

    Raises an error on corrupt records, or if a `write_warc` output is incomplete or does not match
    its manifest. With `skip_damaged`, all intact records are returned instead.
    """
    listing = spark.read.format("binaryFile").load(path, pathGlobFilter="*.warc.gz")
    if not skip_damaged and files.exists(spark, f"{path}/{_STARTED}"):
        _require_complete(listing, path)
    if not split_bytes:
        n_bytes = listing.agg(F.sum("length")).first()[0] or 0
        target_bytes = n_bytes // (
            _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        split_bytes = min(max(target_bytes, _SPLIT_BYTES[0]), _SPLIT_BYTES[1])
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = listing.where("length > 0").select("path", explode(starts).alias("start"))
    # Hash partitioning would leave a third of the tasks empty and give others several splits.
    splits = splits.repartitionByRange(max(1, splits.count()), "path", "start")
    read_partition = partial(_read_splits, split_bytes, skip_damaged)
    return map_batches(splits, read_partition, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return payload metadata for each response and revisit record.

    The output columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type` and
    `refers_to`. A revisit takes its size and digest from the response it references, and
    `refers_to` is that response's page id. All three are null if the response is not in `records`.
    """
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    page_records = materialize(
        _page_records(records, payload_bytes, col("payload_digest"))
    )
    responses = page_records.where("record_type = 'response'")
    revisits = page_records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    targets = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = salted_join(revisits, targets, ["response"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def restore_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `html` for each response and revisit, inverting `write_warc`.

    A revisit gets the HTML of the response it references, or null if that is not in `records`.
    Invalid UTF-8 is replaced with U+FFFD, URLs stay escaped as written, and a missing page id
    becomes null. Other record types are skipped. The archives are scanned once, and only HTML
    referenced by a revisit is shuffled, provided the referenced ids can be broadcast.
    """
    url = col("headers")["warc-target-uri"].alias("url")
    html = make_valid_utf8(col("payload").cast("string")).alias("html")
    page_records = materialize(_page_records(records, url, html))
    responses = page_records.where("record_type = 'response'")
    revisits = page_records.where("record_type = 'revisit'").select(
        "page_id", "url", "response"
    )
    referenced_ids = broadcast_if_small(revisits.select("response").distinct())
    referenced = responses.select("response", "html").join(
        referenced_ids, "response", "semi"
    )
    targets = keep_first(referenced, ["response"], ["html"])
    restored = salted_join(revisits, targets, ["response"], "left").drop("response")
    return responses.select("page_id", "url", "html").unionByName(restored)


def _require_complete(listing: DataFrame, folder: str) -> None:
    spark = listing.sparkSession
    if not files.exists(spark, f"{folder}/{_COMPLETE}"):
        raise ValueError(f"the writer of {folder} has not finished")
    actual_files = listing.select(
        substring_index("path", "/", -1).alias("name"), "length"
    )
    manifest = spark.read.parquet(f"{folder}/{_FILE_LIST}/rows")
    if mismatch := manifest.join(actual_files, actual_files.columns, "anti").first():
        raise ValueError(
            f"{mismatch['name']} in {folder} is missing, or not of its written size"
        )


def _page_records(records: DataFrame, *columns: Column) -> DataFrame:
    """Select `page_id`, `columns`, `record_type` and the id of the `response` with the payload."""
    headers = col("headers")
    return records.select(
        headers["warc-page-id"].try_cast("long").alias("page_id"),
        *columns,
        headers["warc-type"].alias("record_type"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response"
        ),
    )


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop path to a PyArrow file system and path."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", path), safe=":/@")
    )


def _record_id(page_id, content_hash: bytes) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{content_hash.hex()}')}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters so the URL stays a single header value."""
    return re.sub(
        r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _format_record(row: dict, date: str) -> bytes:
    payload = row["payload"] or b""
    original = row["original"]
    block = _HTTP_HEAD.format(row["n_bytes"]).encode() + _BLANK_LINE + payload
    digest = base64.b32encode(row["sha1"] or hashlib.sha1(payload).digest()).decode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(row["page_id"], row["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(row["url"]),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original["page_id"], row["content"])
        headers["WARC-Refers-To-Target-URI"] = _escape_target_uri(original["url"])
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _write_file(folder: str, date: str, batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    first_row = next(rows, None)
    if first_row is None:
        return
    task_context = TaskContext.get()
    file_system, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    n_records = 0
    with file_system.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
        for row in chain([first_row], rows):
            stream.write(
                gzip.compress(_format_record(row, date), compresslevel=6, mtime=0)
            )
            n_records += 1
        name = f"part-{task_context.partitionId():05}.warc.gz"
        length = stream.tell()
    file_system.move(temp_path, f"{path}/{name}")
    yield pa.record_batch(
        {"name": [name], "length": [length], "n_records": [n_records]}
    )


def _read_splits(split_bytes: int, skip_damaged: bool, batches: Batches) -> Batches:
    for split in (split for batch in batches for split in batch.to_pylist()):
        file_system, path = _resolve_filesystem(split["path"])
        rows, n_bytes = [], 0
        with file_system.open_input_file(path) as file:
            start = split["start"]
            try:
                for record in WarcReader(file).owned_records(
                    start, start + split_bytes, skip_damaged
                ):
                    rows.append(_as_row(split["path"], record) | {"range_start": start})
                    n_bytes += len(record.block) + record.end - record.offset
                    if n_bytes >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, n_bytes = [], 0
            except ValueError as error:
                raise ValueError(f"{split['path']} is damaged: {error}") from error
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _as_row(path: str, record: Record) -> dict:
    payload = record.payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    values = (
        path,
        record.offset,
        record.end - record.offset,
        record.headers,
        payload,
        digest,
    )
    return dict(zip(RECORD_SCHEMA.names, values))

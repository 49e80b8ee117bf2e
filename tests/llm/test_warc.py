import base64
import gzip
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from racklens.llm import jobs, sql
from racklens.llm.warc import (
    WarcReader,
    read_warc,
    resolve_revisits,
    restore_pages,
    write_warc,
)
from tests.llm.support import (
    assert_matches_statement,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support.compare import assert_same_rows

COLUMNS = "page_id long, url string, html string"


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        block
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_blocks_by_range(
    data: bytes, size: int, skip_damaged: bool = False
) -> list[bytes]:
    reader = WarcReader(pa.BufferReader(data))
    splits = (
        reader.owned_records(start, start + size, skip_damaged)
        for start in range(0, len(data), size)
    )
    return [record.block for records in splits for record in records]


@pytest.mark.parametrize("size", [1, 2, 7, 100, 10**6])
def test_reads_each_record_once_despite_false_record_boundaries(size):
    # Synthetic payloads, stored uncompressed: gzip magic bytes, non-WARC gzip and a nested archive.
    blocks = [
        b"first",
        b"\x1f\x8b\x08" * 5,
        gzip.compress(b"no record"),
        make_gzip_member(b"in") * 3,
        b"",
    ]
    assert (
        read_blocks_by_range(
            b"".join(make_gzip_member(block, 0) for block in blocks), size
        )
        == blocks
    )


@pytest.mark.parametrize("size", [10_000, 70_000, 400_000])
def test_reads_large_records_and_nested_archives(size):
    rng = random.Random(0)
    nested = b"".join(make_gzip_member(rng.randbytes(3000)) for _ in range(80))
    blocks = [rng.randbytes(n) for n in (90_000, 10, 1_500_000)] + [
        nested,
        b"a",
        nested,
    ]
    assert (
        read_blocks_by_range(
            b"".join(make_gzip_member(block, 0) for block in blocks), size
        )
        == blocks
    )


@pytest.mark.parametrize("size", [13, 10**6])
def test_corrupt_records_raise_unless_skipped(size):
    # Deliberately corrupted: a bad checksum in the middle and a truncated final member.
    data = (
        make_gzip_member(b"a")
        + make_gzip_member(b"b")[:-8]
        + bytes(8)
        + make_gzip_member(b"c")
        + make_gzip_member(b"d")[:-3]
    )
    assert read_blocks_by_range(data, size, skip_damaged=True) == [b"a", b"c"]
    with pytest.raises(ValueError, match="no WARC record"):
        read_blocks_by_range(data, size)


def test_archive_pages_matches_sql(spark, data_root):
    result = jobs.archive_pages(spark, str(data_root / "sf0.01"))
    assert_matches_statement(result, sql.ARCHIVED_PAGES, data_root / "sf0.01")


def test_archive_pages_matches_python_reference_with_mid_file_splits(
    spark, data_root, tmp_path
):
    pages = read_sample_rows(data_root / "sf0.1", "pages")
    payloads = sorted(
        (page["page_id"], (page["html"] or "").encode()) for page in pages
    )
    original_ids = {payload: page_id for page_id, payload in payloads}
    expected = []
    for page_id, payload in payloads:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_original = original_ids[payload] == page_id
        type_and_ref = (
            ("response", None) if is_original else ("revisit", original_ids[payload])
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    result = jobs.archive_pages(spark, str(data_root / "sf0.1"), folder=str(tmp_path))
    assert_same_rows(result, expected)
    assert (
        read_warc(spark, str(tmp_path)).filter("range_start > 0").count()
        > len(pages) / 2
    )


def test_rejects_archive_with_missing_file_or_completion_marker(spark, tmp_path):
    pages = spark.range(0, 4, 1, 2).selectExpr(
        "id page_id", "'u' url", "string(id) html"
    )
    write_warc(pages, str(tmp_path))
    min(tmp_path.glob("*.warc.gz")).unlink()
    with pytest.raises(ValueError, match="is missing"):
        read_warc(spark, str(tmp_path))
    (tmp_path / "_complete.json").unlink()
    with pytest.raises(ValueError, match="has not finished"):
        read_warc(spark, str(tmp_path))
    assert read_warc(spark, str(tmp_path), skip_damaged=True).count() == 2


def test_round_trip_deduplicates_payloads_as_revisits(spark, tmp_path):
    # Synthetic pages: one payload mimics a WARC record and one URL attempts header injection.
    fake_record = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_text = generate_text(1, 200_000)
    rows = [
        (1, "a\r\nWARC-Type: x", fake_record),
        (2, None, fake_record),
        (None, "b", fake_record),
    ]
    rows += [(3, "c", long_text), (4, "d", None), (5, "e", "")]
    rows += [(6, "f", "twice"), (6, "f", "twice"), (0, "g", "twice")]
    pages = table(spark, COLUMNS, rows).withColumns(
        {"payload": lit(1), "content": lit(1)}
    )
    folder = str(tmp_path / "my 100% archive")
    assert write_warc(pages.repartition(2), folder, min_revisit_bytes=1) == len(rows)

    records = read_warc(spark, folder, split_bytes=100_000)
    payloads = {
        row.headers.get("warc-page-id"): row.payload.decode()
        for row in records.collect()
    }
    assert (payloads["1"], payloads["2"], payloads["3"]) == ("", fake_record, long_text)
    resolved = (
        resolve_revisits(records)
        .select("page_id", "payload_bytes", "refers_to")
        .collect()
    )
    size = len(fake_record.encode())
    expected = [
        (1, size, 2),
        (2, size, None),
        (None, size, 2),
        (3, len(long_text), None),
    ]
    expected += [(4, 0, None), (5, 0, None), (6, 5, None), (6, 5, None), (0, 5, 6)]
    assert sorted(map(tuple, resolved), key=str) == sorted(expected, key=str)

    file_contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    ]
    assert sum(content.count(b"\r\nWARC-Type: ") for content in file_contents) == len(
        rows
    )
    with pytest.raises(FileExistsError):
        write_warc(pages, folder)


def test_restored_pages_match_written_pages(spark, tmp_path):
    rows = [(1, "a", "é"), (2, "b", "é"), (2, "b", "é"), (None, "c", "é")]
    rows += [(3, "d", ""), (4, "e", ""), (5, "f", generate_text(1, 200_000))]
    write_warc(table(spark, COLUMNS, rows), str(tmp_path))
    (tmp_path / "other.warc.gz").write_bytes(make_gzip_member(b"no page"))
    records = read_warc(spark, str(tmp_path))
    assert Counter(restore_pages(records).collect()) == Counter(rows)
    orphan_revisits = records.filter("headers['warc-page-id'] = '1'")
    assert restore_pages(orphan_revisits).collect() == [(1, "a", None)]


def test_reads_each_split_in_a_separate_partition(spark, tmp_path):
    for name in "abc":
        (tmp_path / f"{name}.warc.gz").write_bytes(make_gzip_member(b"x") * 5)
    records = read_warc(spark, str(tmp_path), split_bytes=len(make_gzip_member(b"x")))
    partition_ids = records.select(spark_partition_id()).collect()
    assert len(set(partition_ids)) == len(partition_ids) == 15


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_warc(table(spark, COLUMNS, []), str(tmp_path)) == 0
    assert resolve_revisits(read_warc(spark, str(tmp_path))).count() == 0
    assert restore_pages(read_warc(spark, str(tmp_path))).count() == 0

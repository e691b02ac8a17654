"""Byte-exact round-trip tests for the content archive and WARC files. All pages are synthetic."""

import gzip
import hashlib
import io
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.rows import count_by_value
from tillroll.llm import content_archive, warc
from tillroll.llm.content_archive import ContentArchive

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
ROWS = [
    (1, "http://a.example/1", LARGE),
    (7, "http://a.example/7", LARGE),
    (3, None, LARGE),
    (4, "http://a.example/ü", SMALL),
    (5, "http://a.example/\r\nWARC-Type: revisit", SMALL),
    (6, "", FAKE_WARC_RECORD),
    (8, "http://a.example/8", None),
    (9, "http://a.example/9", "long " * 10**6),
]


def round_trip(spark, pages_df, folder, **options):
    records_df = warc.build_page_records(pages_df)
    archive = ContentArchive(spark, f"{folder}/archive")
    archive.write(records_df)
    restored_df = warc.read_warc(
        warc.write_warc(archive.records(), f"{folder}/warc", **options)
    )
    assert count_by_value(restored_df) == count_by_value(records_df)
    return archive, warc.resolve_revisits(restored_df)


def expected_record(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        record_type,
        refers_to,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
    )


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    archive, pages_df = round_trip(
        spark, spark.createDataFrame(ROWS, PAGES_SCHEMA), tmp_path, file_bytes=1
    )
    expected = [
        expected_record(n, html, 7 if n in (1, 3) else None) for n, _, html in ROWS
    ]
    assert count_by_value(pages_df.drop("url")) == Counter(expected)
    assert (archive.heads.count(), archive.payloads.count()) == (8, 5)
    files = list((tmp_path / "warc").glob("*.warc.gz"))
    assert len(files) == len(ROWS)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    records_df = warc.build_page_records(
        spark.createDataFrame(ROWS[:3], PAGES_SCHEMA)
    ).coalesce(1)
    (file,) = warc.write_warc(records_df, str(tmp_path / "warc")).collect()
    data = Path(file.path.removeprefix("file:")).read_bytes()
    member_count = 0
    while data:
        decompressor = zlib.decompressobj(31)
        assert (
            len(list(warc.parse_records(io.BytesIO(decompressor.decompress(data)))))
            == 1
        )
        data = decompressor.unused_data
        member_count = member_count + 1
    assert member_count == file.records == 3


def test_handles_null_ids_duplicate_rows_and_clashing_columns(spark, tmp_path):
    rows = [(2, "u", LARGE), (2, "u", LARGE), (None, None, None), (None, None, None)]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 key", "2 payload", "3 digest"
    )
    expected = [
        expected_record(2, LARGE),
        expected_record(2, LARGE, 2),
        *[expected_record(None, None)] * 2,
    ]
    assert count_by_value(
        round_trip(spark, pages_df, tmp_path)[1].drop("url")
    ) == Counter(expected)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        round_trip(spark, spark.createDataFrame([], PAGES_SCHEMA), tmp_path)[
            1
        ].collect()
        == []
    )


def test_detects_corrupted_payload(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.write(spark.createDataFrame([(b"head", b"payload")], warc.RECORD_SCHEMA))
    # Simulate corruption by adding a different payload under the stored digest.
    corrupted_table = pa.table(
        {"digest": [hashlib.sha256(b"payload").digest()], "payload": [b"other"]}
    )
    pq.write_table(
        corrupted_table, tmp_path / "archive" / "payloads" / "forged.parquet"
    )
    with pytest.raises(Exception, match="lost or altered"):
        archive.records().collect()


def test_digest_collision_leaves_archive_uncommitted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        content_archive, "_digest", lambda payload: payload.substr(1, 1)
    )
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    with pytest.raises(ValueError, match="same digest"):
        archive.write(
            spark.createDataFrame([(b"", b"ab"), (b"", b"ac")], warc.RECORD_SCHEMA)
        )
    with pytest.raises(FileNotFoundError):
        archive.records()


def test_preserves_third_party_headers_and_rejects_truncated_record():
    header = b"WARC/1.0\r\nwarc-type:  resource\r\nX-Note: a\r\n b\r\ncontent-length:5\r\n\r\n"
    record = header + b"\xff\r\n\r\n" + b"\r\n\r\n"
    assert (
        list(warc.parse_records(io.BytesIO(record * 2)))
        == [(header, b"\xff\r\n\r\n")] * 2
    )
    with pytest.raises(ValueError, match="cut off"):
        list(warc.parse_records(io.BytesIO(record[:-3])))

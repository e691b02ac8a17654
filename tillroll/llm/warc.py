"""Build WARC 1.1 records from pages, and read and write ``.warc.gz`` files.

A record is a row with two binary columns. ``head`` holds the raw bytes that precede the payload:
the WARC header and, if the block is an HTTP message, the HTTP header. ``payload`` holds the rest
of the block. Neither includes the two blank lines that terminate a record.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from tillroll.llm import files
from tillroll.llm.arrays import make_record_batch
from tillroll.llm.keyed import add_unique_key, to_utf8_bytes
from tillroll.llm.steps import store, materialize_table, task_count
from tillroll.operators.joins import skew_safe_join
from tillroll.sources.storage import exists

RECORD_SCHEMA = "head binary, payload binary"

_END_OF_HEADER = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 * 2**20


def build_page_records(
    pages: DataFrame,
    revisit_from: int = 1000,
    fetched_at: datetime = datetime(2000, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Build one WARC record per row from ``page_id``, ``url`` and ``html``, dropping other columns.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``revisit_from`` bytes are deduplicated: the page with the largest ID becomes the response, and
    the others become revisit records with no payload. Null IDs sort as largest, and duplicate rows
    each get their own record. A null URL becomes ``about:blank``, and whitespace in a URL is
    percent-encoded.

    Args:
        fetched_at: The timestamp written to every record, since pages have none of their own.
    """
    corpus = add_unique_key(pages, "page_id", "html")
    size = octet_length(corpus.text)
    digest = unhex(sha2(corpus.text, 256))
    # An unescaped line break in a URL would end its header field and allow header injection.
    url = coalesce(corpus["url"].cast("string"), lit("about:blank"))
    for char_code in (0x09, 0x0A, 0x0D, 0x20):
        url = replace(url, lit(chr(char_code)), lit(f"%{char_code:02X}"))
    df = corpus.rows.select(
        "key",
        corpus["page_id"].cast("string").alias("page_id"),
        url.alias("url"),
        corpus.text.alias("payload"),
        when(size >= revisit_from, digest).alias("digest"),
    )
    original = F.max(struct("key", "url")).alias("original")
    large_df = store(
        df.filter(col("digest").isNotNull()).select("key", "url", "digest")
    )
    originals = large_df.groupBy("digest").agg(original, F.count("*").alias("copies"))
    revisits = skew_safe_join(
        large_df.drop("url"), originals.filter(col("copies") > 1), "digest"
    )
    revisits = store(
        revisits.filter(col("key") != col("original.key")).drop("digest", "copies")
    )

    df = df.drop("digest").join(revisits, "key", "left")
    is_revisit = col("original").isNotNull()
    date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": octet_length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(col("key"), col("url"), date),
            "WARC-Date": date,
            "WARC-Target-URI": col("url"),
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": _record_id(
                col("original.key"), col("original.url"), date
            ),
            "WARC-Refers-To-Target-URI": col("original.url"),
            "WARC-Refers-To-Date": when(is_revisit, date),
            "Page-ID": col("page_id"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": octet_length(http_header) + octet_length(body),
        },
    )
    return df.select(
        to_utf8_bytes(concat(warc_header, http_header)).alias("head"),
        body.alias("payload"),
    )


def header_field(name: str, head_col: str = "head") -> Column:
    """Extract a WARC header field by case-insensitive name, or null if it is missing."""
    warc_header = substring_index(
        make_valid_utf8(col(head_col).cast("string")), "\r\n\r\n", 1
    )
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract(warc_header, pattern, 1), lit(""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return payload metadata for ``build_page_records`` output, resolving revisits to responses.

    Returns:
        ``page_id``, ``url``, ``record_type``, ``refers_to`` (for a revisit, the response's page
        ID), and the ``payload_bytes`` and ``payload_digest`` (SHA-1) of the response's payload.
        The last three are null for a revisit whose response is not in ``records``.
    """
    metadata = store(
        records.select(
            header_field("WARC-Record-ID").alias("record"),
            header_field("WARC-Refers-To").alias("response"),
            header_field("Page-ID").try_cast("long").alias("page_id"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Type").alias("record_type"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = metadata.filter(~is_revisit)
    targets = responses.select(
        col("record").alias("response"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = skew_safe_join(
        metadata.filter(is_revisit).drop(*payload_cols), targets, "response", "left"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "url", "record_type", "refers_to", *payload_cols
    )


def write_warc(
    records: DataFrame, folder: str, file_bytes: int = 2**28, level: int = 3
) -> DataFrame:
    """Write records to a new folder, one gzip member each, and list the files in ``manifest``.

    Only files listed in the manifest are valid, since failed tasks may leave orphaned files.

    Args:
        file_bytes: The size at which to roll over to a new file.
        level: The gzip compression level.

    Returns:
        The manifest, with columns ``path``, ``records`` and ``bytes``.
    """
    spark = records.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    folder = files.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(
                head.as_py() + payload.as_py() + _END_OF_HEADER, level, mtime=0
            )
            for batch in batches
            for head, payload in zip(batch["head"], batch["payload"])
        )
        member = next(members, None)
        while member:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            count = 0
            size = 0
            with files.created(path) as file:
                while member and size < file_bytes:
                    count, size = count + 1, size + file.write(member)
                    member = next(members, None)
            yield make_record_batch(path=[path], records=[count], bytes=[size])

    payload = coalesce("payload", lit(b"")).alias("payload")
    valid_df = records.filter(col("head").isNotNull()).select("head", payload)
    manifest = valid_df.mapInArrow(
        write_partition, "path string, records long, bytes long"
    )
    return materialize_table(manifest, f"{folder}/manifest")


def read_warc(paths_df: DataFrame) -> DataFrame:
    """Read records from the files in the ``path`` column, streaming each file in a single task.

    Files ending in ``.gz`` are decompressed. A corrupt or truncated record raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with files.open_input_stream(
                    path, "gzip" if path.endswith(".gz") else None
                ) as stream:
                    yield from _batch_records(
                        parse_records(io.BufferedReader(stream, 2**20))
                    )

    paths = paths_df.select("path").dropna()
    num_partitions = task_count(paths.sparkSession, paths.count(), 1)
    return paths.repartition(num_partitions).mapInArrow(read_partition, RECORD_SCHEMA)


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(head, payload)`` for each record in a stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        lines = [line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(4) != _END_OF_HEADER:
            raise ValueError(
                f"the record that starts {header[:200]!r} is damaged or cut off"
            )
        http_end = block.find(_END_OF_HEADER)
        is_http = re.search(rb"(?i)\r\ncontent-type:[ \t]*application/http", header)
        payload_start = (
            http_end + len(_END_OF_HEADER) if is_http and http_end >= 0 else 0
        )
        yield header + block[:payload_start], block[payload_start:]


def _batch_records(records: Iterable[tuple[bytes, bytes]]) -> Iterator[pa.RecordBatch]:
    heads, payloads, size = [], [], 0
    for head, payload in records:
        heads.append(head)
        payloads.append(payload)
        size += len(head) + len(payload)
        if size >= _BATCH_BYTES:
            yield make_record_batch(head=heads, payload=payloads)
            heads, payloads, size = [], [], 0
    if heads:
        yield make_record_batch(head=heads, payload=payloads)


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header, including its terminating blank line. Null-valued fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), lit(v).cast("string")) for name, v in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(key: Column, url: Column, date: str) -> Column:
    """Return a name-based UUID, so task retries produce the same record. Null if ``key`` is null."""
    digest = md5(concat(key.cast("string"), lit(f" {date} "), url))
    uuid_str = regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5"
    )
    return concat(lit("<urn:uuid:"), uuid_str, lit(">"))

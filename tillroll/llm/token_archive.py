"""Compressed binary storage for token ids, with block-level random access.

A file is a sequence of blocks, each holding whole documents. All integers are little-endian::

    "TKR1" | CRC-32 of the rest | vocab size | CRC-32 of ids | id count | index bytes | code bytes
    index: document ids and lengths, as an Arrow IPC stream
    code:  their token ids, encoded by ``range_coder``

The first checksum detects corruption before decoding, and the second verifies the decoded ids.
The Parquet table ``blocks`` is the manifest of block locations. It is written last, and files it
does not list, such as those left by a failed task, are not part of the archive.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.llm import files, range_coder
from tillroll.llm.arrays import (
    make_record_batch,
    to_binary_array,
    lengths_to_bounds,
    iter_text_batches,
)
from tillroll.llm.byte_tokens import create_encoder
from tillroll.llm.keyed import add_unique_key
from tillroll.llm.steps import passing_steps, share, materialize_table, task_count
from tillroll.llm.tokens import Encoder
from tillroll.operators.ranking import running_totals
from tillroll.sources.storage import SUCCESS_MARKER, exists

_MAGIC = b"TKR1"
_SEAL, _HEAD = "<4sI", "<IIQQQ"

# Approximate bytes of input text per file, and token ids decoded per task.
_FILE_TEXT_BYTES = 32 * 2**20
_TASK_IDS = 2**24


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails a checksum."""


@dataclass(frozen=True)
class Block:
    """The document ids, token counts and concatenated token ids of consecutive documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray

    def to_bytes(self, vocab_size: int) -> bytes:
        """Serialize the block to its on-disk format."""
        documents = make_record_batch(doc_id=self.doc_ids, length=self.lengths)
        index = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(index, documents.schema, options=options) as stream:
            stream.write_batch(documents)
        sections = [index.getvalue(), range_coder.encode(self.ids, vocab_size)]
        header = struct.pack(
            _HEAD, vocab_size, zlib.crc32(self.ids), len(self.ids), *map(len, sections)
        )
        body = b"".join([header, *sections])
        return struct.pack(_SEAL, _MAGIC, zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> "Block":
        """Deserialize a block and verify its checksums."""
        body = data[struct.calcsize(_SEAL) :]
        index_start = struct.calcsize(_HEAD)
        if len(body) < index_start or struct.unpack_from(_SEAL, data) != (
            _MAGIC,
            zlib.crc32(body),
        ):
            raise CorruptBlockError("the stored bytes do not match their checksum")
        vocab_size, checksum, num_ids, index_size, _ = struct.unpack_from(_HEAD, body)
        code_start = index_start + index_size
        documents = pa.ipc.open_stream(body[index_start:code_start]).read_next_batch()
        ids = range_coder.decode(body[code_start:], num_ids, vocab_size)
        if zlib.crc32(ids) != checksum:
            raise CorruptBlockError("the decoded ids do not match their checksum")
        return cls(documents["doc_id"], documents["length"].to_numpy(), ids)


@dataclass(frozen=True)
class TokenArchive:
    """A tokenized corpus, sorted by document id and stored in a folder shared by all executors."""

    spark: SparkSession
    folder: str

    def write(
        self, docs: DataFrame, tokenizer_file: str, end_id: int, block_ids: int = 2**21
    ) -> None:
        """Tokenize each text in full, append ``end_id``, and write the token ids to a new folder.

        A null or empty text is stored as just ``end_id``. Rows with null or duplicate ids are all
        stored, in the package's standard row order. Columns other than ``doc_id`` and ``text`` are
        dropped, and empty input produces an archive with no blocks. Texts are never split, so a
        task needs memory of up to 40 times its longest text.

        Args:
            tokenizer_file: Path to a ``tokenizers`` library file on the driver.
            block_ids: Target token count per block. A block ends with the document that reaches
                it. Larger blocks compress better and faster; smaller ones speed up lookups.
        """
        if exists(self.spark, self.folder):
            raise FileExistsError(f"{self.folder} exists already")
        if block_ids < 1 or end_id < 0:
            raise ValueError("block_ids must be positive, and end_id not negative")
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        vocab_size = (
            max(end_id, *Encoder(tokenizer_json).tokenizer.get_vocab().values()) + 1
        )
        broadcast_encoder = share(self.spark, create_encoder(tokenizer_json))
        folder = files.qualify_path(self.spark, self.folder)

        def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            for batch in iter_text_batches(batches, 2**22):
                ids, bounds = broadcast_encoder.value.encode(batch["text"])
                yield Block(
                    batch["doc_id"],
                    np.diff(bounds) + 1,
                    np.insert(ids, bounds[1:], end_id),
                )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = _rebatch_blocks(tokenize_batches(batches), block_ids)
            if first_block := next(blocks, None):
                yield from _write_blocks(
                    chain([first_block], blocks), folder, vocab_size
                )

        corpus = add_unique_key(docs)
        texts = corpus.rows.select("key", corpus["doc_id"], corpus.text)
        texts = texts.toDF("key", "doc_id", "text")
        num_partitions = task_count(self.spark, corpus.size, _FILE_TEXT_BYTES)
        sorted_df = texts.repartitionByRange(
            num_partitions, "key"
        ).sortWithinPartitions("key")
        id_type = texts.schema["doc_id"].dataType.simpleString()
        schema = (
            "file string, offset long, size long, n_docs long, n_ids long, "
            f"first_doc_id {id_type}, last_doc_id {id_type}"
        )
        with passing_steps(self.spark) as materialize:
            manifest_df = materialize(sorted_df.mapInArrow(write_partition, schema))
            cumulative_df = running_totals(
                manifest_df, [], ["file", "offset"], {"end": col("n_ids")}
            )
            start = (col("end") - col("n_ids")).alias("start")
            materialize_table(
                cumulative_df.select(*manifest_df.columns, start),
                f"{self.folder}/blocks",
            )

    def blocks(self) -> DataFrame:
        """Return each block's ``file``, ``offset``, ``size``, document range and token ``start``."""
        if not exists(self.spark, f"{self.folder}/blocks/{SUCCESS_MARKER}"):
            raise FileNotFoundError(f"{self.folder} is no finished token archive")
        return self.spark.read.parquet(f"{self.folder}/blocks")

    def read(self, start: int = 0, end: int = 2**63 - 1) -> DataFrame:
        """Read the documents that overlap the token range ``[start, end)``, by default all of them.

        Only overlapping blocks are opened. A corrupt block fails the job with its file and offset.

        Returns:
            One row per document with ``doc_id``, ``start`` (token offset in the archive),
            ``n_tokens`` and ``ids`` (packed as little-endian uint32).
        """

        def overlaps(length_col: str) -> Column:
            return (col("start") < end) & (col("start") + col(length_col) > start)

        folder = files.qualify_path(self.spark, self.folder)

        def decode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                block = _read_block(folder, entry)
                bounds = lengths_to_bounds(block.lengths)
                yield make_record_batch(
                    doc_id=block.doc_ids,
                    start=entry["start"] + bounds[:-1],
                    n_tokens=block.lengths,
                    ids=to_binary_array(block.ids.view(np.uint8), 4 * bounds),
                )

        blocks = self._dealt_out(self.blocks().filter(overlaps("n_ids")))
        id_type = blocks.schema["first_doc_id"].dataType.simpleString()
        schema = f"doc_id {id_type}, start long, n_tokens long, ids binary"
        return blocks.mapInArrow(decode_blocks, schema).filter(overlaps("n_tokens"))

    def damaged_blocks(self) -> DataFrame:
        """Decode every block and return the ``blocks`` rows that fail, with the error in ``fault``."""
        folder = files.qualify_path(self.spark, self.folder)

        def get_read_error(entry: dict) -> str | None:
            try:
                _read_block(folder, entry)
            except (CorruptBlockError, FileNotFoundError) as error:
                return str(error)
            return None

        def verify_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                errors = pa.array(map(get_read_error, batch.to_pylist()), pa.string())
                yield batch.append_column("fault", errors)

        blocks = self._dealt_out(self.blocks())
        verified_df = blocks.mapInArrow(
            verify_blocks, f"{blocks.schema.toDDL()}, fault string"
        )
        return verified_df.filter(col("fault").isNotNull())

    def _dealt_out(self, blocks: DataFrame) -> DataFrame:
        total_ids = blocks.agg(F.sum("n_ids")).first()[0]
        return blocks.repartition(task_count(self.spark, total_ids or 0, _TASK_IDS))


def _rebatch_blocks(blocks: Iterable[Block], block_ids: int) -> Iterator[Block]:
    """Regroup documents into blocks that end as soon as they reach ``block_ids`` tokens."""
    pending, remaining = [], block_ids
    for block in blocks:
        bounds = lengths_to_bounds(block.lengths)
        start = 0
        while start < len(block.lengths):
            end = min(
                np.searchsorted(bounds, bounds[start] + remaining), len(block.lengths)
            )
            ids = block.ids[bounds[start] : bounds[end]]
            pending.append(
                Block(block.doc_ids[start:end], block.lengths[start:end], ids)
            )
            start, remaining = end, remaining - len(ids)
            if remaining <= 0:
                yield _concat_blocks(pending)
                pending, remaining = [], block_ids
    if pending:
        yield _concat_blocks(pending)


def _concat_blocks(blocks: list[Block]) -> Block:
    return Block(
        pa.concat_arrays([block.doc_ids for block in blocks]),
        np.concatenate([block.lengths for block in blocks]),
        np.concatenate([block.ids for block in blocks]),
    )


def _write_blocks(
    blocks: Iterable[Block], folder: str, vocab_size: int
) -> list[pa.RecordBatch]:
    """Write one task's file. File names sort in document order and are unique per task attempt."""
    file_name = f"{TaskContext.get().partitionId():010}-{uuid.uuid4().hex}.tokens"
    entries = []
    with files.created(f"{folder}/{file_name}") as file:
        for block in blocks:
            data = block.to_bytes(vocab_size)
            entry = make_record_batch(
                file=[file_name],
                offset=[file.tell()],
                size=[len(data)],
                n_docs=[len(block.lengths)],
                n_ids=[len(block.ids)],
                first_doc_id=block.doc_ids.take([0]),
                last_doc_id=block.doc_ids.take([len(block.lengths) - 1]),
            )
            entries.append(entry)
            file.write(data)
    return entries


def _read_block(folder: str, entry: dict) -> Block:
    data = files.read_range(f"{folder}/{entry['file']}", entry["offset"], entry["size"])
    try:
        return Block.from_bytes(data)
    except CorruptBlockError as error:
        raise CorruptBlockError(
            f"{entry['file']} at byte {entry['offset']}: {error}"
        ) from None

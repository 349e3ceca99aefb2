"""Read and write a tokenized corpus as Simple-8b binary files, sorted by ascending ``doc_id``.

A directory contains ``*.s8b`` files and a Parquet ``index`` with one row per file segment. Each
segment is little-endian and consists of the magic bytes, a CRC-32 of the remaining bytes, seven
array lengths as 64-bit integers, and the arrays themselves: document ids, token counts per
document, then the fields of ``EncodedIds``. Segments are padded to a 64-bit word boundary.

Each task attempt writes to a unique file name, and readers use only files listed in the index.
Spark commits the index last, so partial output from a lost executor or aborted run is never visible.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.llm.arrays import lengths_to_offsets, to_list_array
from starcast.llm.simple8b import EncodedIds
from starcast.llm.subwords import SubwordTokenizer, ids_crc32
from starcast.llm.tasks import select_id_and_text, slice_batches
from starcast.operators.batches import Batches, Columns, map_batches
from starcast.operators.joins import get_shuffle_partitions
from starcast.sources.storage import materialize, qualify_path, release, write_table

MAGIC = b"S8B1"
SEGMENT_TEXT_BYTES = 1 << 20

_ARRAY_DTYPES = ("<i8", "<i8", "<u8", "<u4", "<u4", "<u4", "<u4")
_PREAMBLE_STRUCT = struct.Struct("<4sI")
_LENGTHS_STRUCT = struct.Struct(f"<{len(_ARRAY_DTYPES)}Q")


@dataclass(frozen=True)
class Segment:
    """The ids, token counts and encoded tokens of a block of consecutive documents."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: EncodedIds

    def to_bytes(self) -> bytes:
        """Serialize the segment."""
        arrays = (self.doc_ids, self.lengths, *vars(self.tokens).values())
        body = _LENGTHS_STRUCT.pack(*map(len, arrays))
        body += b"".join(
            array.astype(dtype).tobytes() for array, dtype in zip(arrays, _ARRAY_DTYPES)
        )
        body += bytes(-len(body) % 8)
        return _PREAMBLE_STRUCT.pack(MAGIC, zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> Segment:
        """Deserialize a segment, raising ``ValueError`` if the magic bytes or checksum are wrong."""
        body = memoryview(data)[_PREAMBLE_STRUCT.size :]
        if data[: _PREAMBLE_STRUCT.size] != _PREAMBLE_STRUCT.pack(
            MAGIC, zlib.crc32(body)
        ):
            raise ValueError("damaged token segment")
        arrays, offset = [], _LENGTHS_STRUCT.size
        for length, dtype in zip(_LENGTHS_STRUCT.unpack_from(body), _ARRAY_DTYPES):
            arrays.append(np.frombuffer(body, dtype, length, offset))
            offset += arrays[-1].nbytes
        return cls(arrays[0], arrays[1], EncodedIds(*arrays[2:]))


def _write_shard(
    batches: Batches, output_dir: str, tokenizer: SubwordTokenizer
) -> Iterator[Columns]:
    """Write a sorted partition to one file and yield its index entries after closing the file."""
    slices = slice_batches(batches, max_bytes=SEGMENT_TEXT_BYTES)
    if (first_slice := next(slices, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"tokens-{shard_id:06d}-{uuid.uuid4().hex}.s8b"
    file_system, root = FileSystem.from_uri(output_dir)
    file_system.create_dir(root)
    index_entries, token_offset = [], 0
    with file_system.open_output_stream(f"{root}/{file_name}") as file:
        for batch in chain([first_slice], slices):
            doc_ids, (token_ids, lengths) = batch[
                "doc_id"
            ].to_numpy(), tokenizer.encode(batch["text"])
            data = Segment(doc_ids, lengths, EncodedIds.encode(token_ids)).to_bytes()
            location = (shard_id, file_name, file.tell(), len(data))
            index_entries.append(
                (*location, doc_ids[0], doc_ids[-1], token_offset, len(token_ids))
            )
            file.write(data)
            token_offset += len(token_ids)
    yield list(zip(*index_entries))


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer: SubwordTokenizer
) -> DataFrame:
    """Tokenize each text, append the end token and write one file per shuffle partition.

    Returns the index, where ``start`` is each segment's global token offset. Any existing index in
    ``output_dir`` is overwritten, leaving its files orphaned. A null or empty text is encoded as
    just the end token. Rows that share a ``doc_id`` are all written, ordered by text.
    """
    spark = docs.sparkSession
    output_uri = qualify_path(spark, output_dir)
    partitioned_docs = select_id_and_text(docs).repartitionByRange(
        get_shuffle_partitions(spark), "doc_id"
    )
    segments = materialize(
        map_batches(
            partitioned_docs.sortWithinPartitions("doc_id", "text"),
            lambda batches: _write_shard(batches, output_uri, tokenizer),
            "shard int, file string, byte_offset long, n_bytes long, first_doc_id long, "
            "last_doc_id long, start long, n_ids long",
        )
    )
    shard_sizes = segments.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    with_offsets = segments.join(
        shard_sizes.select("shard", shard_offset.alias("shift")), "shard"
    )
    index_entries = with_offsets.withColumn(
        "start", F.col("start") + F.col("shift")
    ).drop("shard", "shift")
    index = write_table(index_entries, f"{output_dir}/index")
    release(segments)
    return index


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Decode token files into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optional ``ids``.

    ``start`` is the document's global token offset. Segments are distributed evenly across tasks.
    """
    input_uri = qualify_path(spark, input_dir)

    def read_segments(batches: Batches) -> Iterator[Columns]:
        file_system, root = FileSystem.from_uri(input_uri)
        for entry in chain.from_iterable(map(pa.RecordBatch.to_pylist, batches)):
            with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                segment = Segment.from_bytes(
                    file.read_at(entry["n_bytes"], entry["byte_offset"])
                )
            token_ids = segment.tokens.decode()
            lengths = segment.lengths
            starts = entry["start"] + lengths_to_offsets(lengths)[:-1]
            columns = [segment.doc_ids, starts, lengths, ids_crc32(token_ids, lengths)]
            yield [*columns, to_list_array(token_ids, lengths)] if with_ids else columns

    index = spark.read.parquet(f"{input_dir}/index").repartition(
        get_shuffle_partitions(spark)
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(
        index, read_segments, f"{schema}, ids array<long>" if with_ids else schema
    )

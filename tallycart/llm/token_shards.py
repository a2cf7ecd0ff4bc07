"""Read and write a corpus as binary shards of token ids, compressed in patched frame-of-reference (PFOR) blocks.

An output directory contains ``shard-NNNNNN.pfor`` files, with documents globally sorted by ascending id, and a Parquet
table ``index`` with one row per segment. A shard is a sequence of self-contained, little-endian segments of a few
megabytes each:

=========  ===============================================================================
header     ``PFOR``, number of documents (u32), length of ``ids`` in bytes (u64)
documents  per document: id (i64), token count (u32) and a null flag for the id
ids        the documents' concatenated token ids, packed by ``tallycart.llm.pfor``
=========  ===============================================================================

Tasks write and read shards through PyArrow, so the directory must be on a file system accessible to both Spark and
PyArrow: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.errors import JobError
from tallycart.llm import pfor
from tallycart.llm.batches import TextBuffer, lengths_to_offsets, iter_text_batches
from tallycart.llm.corpus import select_text_columns
from tallycart.llm.tokenizing import Encoder
from tallycart.plans.ordered import SumBefore, scan_in_slices
from tallycart.session import get_shuffle_partitions
from tallycart.storage.files import FileSystem, is_published, publishing
from tallycart.storage.scratch import materialize, temporary_results

SEGMENT_TEXT_BYTES = 4 << 20

_RANGE_KEY_CHARS = 48
_MAGIC = b"PFOR"
_HEADER_FORMAT = "<4sIQ"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("no_id", "?")])
_SEGMENT_SCHEMA = "shard long, offset long, n_bytes long, n_documents long, n_tokens long, last_doc_id long"


@dataclass(frozen=True)
class Segment:
    """A self-contained group of documents in a shard. Readable without Spark, for example by a training loop."""

    documents: np.ndarray
    packed_ids: bytes | memoryview

    @staticmethod
    def parse(data: bytes) -> Segment:
        """Deserialize the segment at the start of ``data``."""
        magic, n_documents, n_bytes = struct.unpack_from(_HEADER_FORMAT, data)
        if magic != _MAGIC:
            raise ValueError("not a segment of a token shard")
        body = memoryview(data)[struct.calcsize(_HEADER_FORMAT) :]
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
        return Segment(documents, body[documents.nbytes :][:n_bytes])

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, len(self.documents), len(self.packed_ids)
        )
        return b"".join([header, self.documents.tobytes(), self.packed_ids])

    def token_ids(self, doc_index: int) -> np.ndarray:
        """Return a document's token ids by its zero-based index in the segment, decoding only the blocks it spans."""
        start, stop = lengths_to_offsets(self.documents["n_tokens"])[
            doc_index : doc_index + 2
        ].tolist()
        return pfor.decode(self.packed_ids, start, stop)


def write_token_shards(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_token_id: int,
    percentile: float = pfor.DEFAULT_PERCENTILE,
) -> None:
    """Tokenize each ``text``, append ``eos_token_id``, and write shards to ``output_dir`` in ascending ``doc_id`` order.

    ``percentile`` determines the bit width of each block. ``output_dir`` must be new and is published atomically.

    Null texts are treated as empty and produce only the EOS token. Texts are never truncated and rows are not
    deduplicated. Null ids sort first and ties are ordered by text. Empty input produces an empty index and no shards.
    Other columns are ignored.
    """
    if not 0 < percentile <= 100:
        raise ValueError(
            f"the percentile must be above 0 and at most 100, not {percentile}"
        )
    spark = docs_df.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # Include a text prefix in the range partition key to spread a skewed id, such as null, over several shards.
    text_prefix = F.substring("text", 1, _RANGE_KEY_CHARS)
    sorted_df = (
        select_text_columns(docs_df)
        .repartitionByRange("doc_id", text_prefix)
        .sortWithinPartitions("doc_id", "text")
    )

    with publishing(spark, output_dir) as staging_dir, temporary_results():
        staging_uri = FileSystem(spark, staging_dir).make_folder(staging_dir)

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _write_shard(
                _encode_segments(batches, tokenizer_json, eos_token_id, percentile),
                staging_uri,
            )

        sanitized_df = sorted_df.withColumn("text", F.make_valid_utf8("text"))
        segments_df = materialize(sanitized_df.mapInArrow(write_shard, _SEGMENT_SCHEMA))
        index_df = scan_in_slices(
            segments_df, [], ["shard", "offset"], start=SumBefore(F.col("n_tokens"))
        )
        index_df.write.parquet(f"{staging_dir}/index")


def read_token_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token shards into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset. ``token_ids`` holds little-endian unsigned 32-bit integers.
    """
    if not is_published(spark, input_dir):
        raise JobError(f"{input_dir} is no complete folder of token shards")
    input_uri = FileSystem(spark, input_dir).qualified(input_dir)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(input_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(
                f"{root}/{shard_name(entry['shard'])}"
            ) as file:
                segment = Segment.parse(file.read_at(entry["n_bytes"], entry["offset"]))
            offsets = lengths_to_offsets(segment.documents["n_tokens"])
            ids = pfor.decode(segment.packed_ids).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        segment.documents["doc_id"].copy(),
                        mask=segment.documents["no_id"].copy(),
                    ),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": TextBuffer(ids.view(np.uint8), offsets * ids.itemsize)
                    .to_arrow()
                    .cast(pa.binary()),
                }
            )

    index_df = spark.read.schema(f"{_SEGMENT_SCHEMA}, start long").parquet(
        f"{input_dir}/index"
    )
    partitioned_df = index_df.repartitionById(
        get_shuffle_partitions(spark), F.col("shard").cast("int")
    )
    return partitioned_df.mapInArrow(
        read_segments, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:06d}.pfor"


def _encode_segments(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    eos_token_id: int,
    percentile: float,
) -> Iterator[Segment]:
    encoder = None
    for batch, texts in iter_text_batches(batches, SEGMENT_TEXT_BYTES):
        encoder = encoder or Encoder(tokenizer_json)
        ids, offsets = encoder.encode(texts)
        documents = np.empty(len(texts), _DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0)
        documents["no_id"] = batch["doc_id"].is_null()
        documents["n_tokens"] = np.diff(offsets) + 1
        yield Segment(
            documents,
            pfor.encode(np.insert(ids, offsets[1:], eos_token_id), percentile),
        )


def _write_shard(
    segments: Iterator[Segment], output_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write this task's shard and yield its index entries. The file is renamed once complete, so retries are safe."""
    first_segment = next(segments, None)
    if first_segment is None:
        return
    filesystem, root = _resolve_filesystem(output_uri)
    shard_id = TaskContext.get().partitionId()
    temp_path = f"{root}/_attempt-{uuid.uuid4().hex}"
    entries = []
    with filesystem.open_output_stream(temp_path) as file:
        for segment in chain([first_segment], segments):
            last_doc = segment.documents[-1]
            entries.append(
                {
                    "shard": shard_id,
                    "offset": file.tell(),
                    "n_bytes": file.write(segment.to_bytes()),
                    "n_documents": len(segment.documents),
                    "n_tokens": int(segment.documents["n_tokens"].sum()),
                    "last_doc_id": (
                        None if last_doc["no_id"] else int(last_doc["doc_id"])
                    ),
                }
            )
    filesystem.move(temp_path, f"{root}/{shard_name(shard_id)}")
    yield pa.RecordBatch.from_pylist(
        entries, pa.schema(dict.fromkeys(entries[0], pa.int64()))
    )


def _resolve_filesystem(hadoop_uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    if hadoop_uri.startswith("file:"):
        return fs.LocalFileSystem(), hadoop_uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", hadoop_uri))

"""Read and write a tokenised corpus as flat binary files that a trainer can memory-map.

Each task writes one shard, made up of three headerless files of little-endian integers:

``<name>.bin``
    The concatenated token ids of the shard's documents. Ids are 16-bit if the vocabulary fits,
    otherwise 32-bit.
``<name>.idx``
    Unsigned 64-bit offsets, one per document plus a final end offset. Document ``i`` is
    ``ids[offsets[i]:offsets[i + 1]]``.
``<name>.doc``
    The signed 64-bit ``doc_id`` of each document.

The Parquet table ``manifest`` lists the shards in order with their global document and token
offsets. It is written last and references only files from successful task attempts, so partial
files left by a lost executor are never read.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm.corpus import NULL_ID_SENTINEL, select_keyed_texts
from adloom.llm.tasks import map_rows
from adloom.llm.tokenizer import ID_TYPE, Encoder, broadcast_tokenizer, encoder_for
from adloom.session import create_literal_df

_OFFSET_TYPE = np.dtype("<u8")
_DOC_ID_TYPE = np.dtype("<i8")
_SHARD_SCHEMA = (
    "position int, name string, id_bytes int, n_documents bigint, n_tokens bigint"
)
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, document_base bigint, token_base bigint"


def write_token_files(
    docs: DataFrame, directory: str, *, end_id: int, tokenizer_file: str | None = None
) -> None:
    """Tokenise each row, append ``end_id`` and write to a new directory in ``doc_id`` order.

    A null or empty text produces only ``end_id``. Duplicate rows are preserved, and rows without a
    ``doc_id`` sort last. An empty input produces an empty manifest. The directory must be
    accessible to all executors through ``pyarrow.fs``: a shared mount, HDFS, S3 or GCS.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if first_row := next(rows, None):
            yield _write_shard(
                chain([first_row], rows),
                directory,
                encoder_for(tokenizer.value),
                end_id,
            )

    # Break ties by input partition id so that heavily duplicated rows spread across shards.
    sorted_docs = (
        select_keyed_texts(docs)
        .select(
            "key.id", "key.text_hash", F.spark_partition_id().alias("reader"), "text"
        )
        .repartitionByRange("id", "text_hash", "reader")
        .sortWithinPartitions("id", "text_hash")
    )
    shards = sorted(
        map_rows(
            sorted_docs.select("id", "text"), write_partition, _SHARD_SCHEMA
        ).collect()
    )
    document_bases = accumulate((shard.n_documents for shard in shards), initial=0)
    token_bases = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest = [
        (*shard, *bases)
        for shard, *bases in zip(shards, document_bases, token_bases, strict=False)
    ]
    create_literal_df(spark, manifest, _MANIFEST_SCHEMA).coalesce(1).write.parquet(
        f"{directory}/manifest"
    )


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the manifest of a completed ``write_token_files`` run, with one row per shard."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{directory}/manifest")


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary ``ID_TYPE`` array, regardless of the integer width on disk.
    """

    def read_shards(shards: Iterator[tuple]) -> Iterator[tuple]:
        for name, id_bytes, token_base in shards:
            with ShardReader(directory, name, id_bytes) as shard:
                for index, doc_id in enumerate(shard.doc_ids.tolist()):
                    ids = shard[index].astype(ID_TYPE)
                    start = token_base + int(shard.offsets[index])
                    yield None if doc_id == NULL_ID_SENTINEL else doc_id, start, len(
                        ids
                    ), ids.tobytes()

    shards = read_manifest(spark, directory).select("name", "id_bytes", "token_base")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_rows(shards.repartition(max(shards.count(), 1)), read_shards, schema)


class ShardReader:
    """Random-access shard reader that memory-maps local files and uses range reads elsewhere."""

    def __init__(self, directory: str, name: str, id_bytes: int):
        filesystem, stem = _resolve_path(directory, name)
        self.offsets = _read_array(filesystem, f"{stem}.idx", _OFFSET_TYPE)
        self.doc_ids = _read_array(filesystem, f"{stem}.doc", _DOC_ID_TYPE)
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._ids = filesystem.open_input_file(f"{stem}.bin")

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        index = range(len(self))[index]
        start, end = (self.offsets[index : index + 2] * self._id_type.itemsize).tolist()
        self._ids.seek(start)
        return np.frombuffer(self._ids.read_buffer(end - start), self._id_type)

    def __enter__(self) -> ShardReader:
        return self

    def __exit__(self, *_) -> None:
        self._ids.close()


def _write_shard(
    rows: Iterator[tuple], directory: str, encoder: Encoder, end_id: int
) -> tuple:
    partition_id = TaskContext.get().partitionId()
    name = f"shard-{partition_id:06d}-{uuid.uuid4().hex[:12]}"
    filesystem, stem = _resolve_path(directory, name)
    filesystem.create_dir(stem.rpartition("/")[0])
    id_type = (
        np.dtype("<u2")
        if max(encoder.vocabulary_size, end_id + 1) <= 2**16
        else ID_TYPE
    )
    doc_ids, offsets = array("q"), array("Q", [0])
    with filesystem.open_output_stream(f"{stem}.bin", buffer_size=2**20) as output:
        for doc_id, text in rows:
            ids = np.frombuffer(encoder.encode(text, end_id), ID_TYPE)
            output.write(ids.astype(id_type))
            doc_ids.append(doc_id)
            offsets.append(offsets[-1] + len(ids))
    _write_array(filesystem, f"{stem}.idx", np.array(offsets, _OFFSET_TYPE))
    _write_array(filesystem, f"{stem}.doc", np.array(doc_ids, _DOC_ID_TYPE))
    return partition_id, name, id_type.itemsize, len(doc_ids), offsets[-1]


def _resolve_path(directory: str, name: str) -> tuple[fs.FileSystem, str]:
    uri = urlparse(directory)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), f"{uri.path}/{name}"
    return fs.FileSystem.from_uri(f"{directory}/{name}".replace("s3a://", "s3://", 1))


def _write_array(filesystem: fs.FileSystem, path: str, values: np.ndarray) -> None:
    with filesystem.open_output_stream(path) as output:
        output.write(values)


def _read_array(filesystem: fs.FileSystem, path: str, dtype: np.dtype) -> np.ndarray:
    with filesystem.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)

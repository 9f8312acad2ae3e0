"""Online, bounded-memory packing of tokenised documents into training sequences.

Each task streams its partition through a fixed number of open sequence buffers, so the corpus is
never shuffled or sorted. Only buffers that are still underfilled at the end of a partition are
shuffled, to be merged with those from neighbouring partitions.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.corpus import select_texts
from adloom.llm.tasks import map_rows
from adloom.llm.tokenizer import ID_TYPE, broadcast_tokenizer, encoder_for
from adloom.sources.scratch import materialize_to_parquet

# Number of partitions whose underfilled buffers are merged in one task.
_MERGE_FAN_IN = 6

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, doc_tokens bigint, ids binary, length bigint,"
    " sequence_id bigint, offset bigint"
)


class DocumentChunk(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def cut(self, length: int) -> tuple[DocumentChunk, DocumentChunk]:
        """Split the chunk into its first ``length`` tokens and the remainder."""
        byte_offset = length * ID_TYPE.itemsize
        remainder = self._replace(start=self.start + length, ids=self.ids[byte_offset:])
        return self._replace(ids=self.ids[:byte_offset]), remainder


@dataclass
class SequenceBuffer:
    """A buffer that accumulates the chunks of one training sequence."""

    free: int
    pieces: list[DocumentChunk] = field(default_factory=list)

    def add(self, chunk: DocumentChunk) -> None:
        self.pieces.append(chunk)
        self.free -= chunk.length


@dataclass(frozen=True)
class BestFitPacker:
    """Best-fit packer for sequences of ``capacity`` tokens, using up to ``open_windows`` buffers.

    Each chunk goes to the fullest buffer with room for it. If none has room and the buffer limit
    is reached, the fullest is flushed. If that would leave more than ``max_padding`` tokens unused,
    the chunk is first split to fill it. With ``max_padding=capacity``, only documents longer than
    a sequence are split.
    """

    capacity: int = 2048
    open_windows: int = 128
    max_padding: int = 16

    def __post_init__(self):
        if self.capacity < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(f"cannot pack with {self}")

    def pack(
        self, chunks: Iterable[DocumentChunk], underfilled: list[SequenceBuffer]
    ) -> Iterator[SequenceBuffer]:
        """Yield completed buffers and append any that remain incomplete to ``underfilled``."""
        buffers: list[SequenceBuffer] = []
        for chunk in chunks:
            yield from self._place(chunk, buffers)
        for buffer in buffers:
            if buffer.free <= min(self.max_padding, self.capacity // 2):
                yield buffer
            else:
                underfilled.append(buffer)

    def merge(self, chunks: Iterable[DocumentChunk]) -> Iterator[SequenceBuffer]:
        """Repack leftover chunks and flush all buffers. At most one exceeds ``max_padding``."""
        underfilled: list[SequenceBuffer] = []
        final_buffers: list[SequenceBuffer] = []
        yield from self.pack(chunks, underfilled)
        remaining_chunks = (chunk for buffer in underfilled for chunk in buffer.pieces)
        yield from replace(self, open_windows=1).pack(remaining_chunks, final_buffers)
        yield from final_buffers

    def _place(
        self, chunk: DocumentChunk, buffers: list[SequenceBuffer]
    ) -> Iterator[SequenceBuffer]:
        """Add a chunk and yield completed buffers, keeping ``buffers`` sorted fullest first."""
        free_space = attrgetter("free")
        while chunk.length > self.capacity:
            head, chunk = chunk.cut(self.capacity)
            yield SequenceBuffer(0, [head])
        if (
            len(buffers) == self.open_windows
            and buffers[-1].free < chunk.length < self.capacity
        ):
            fullest = buffers.pop(0)
            if fullest.free > self.max_padding:
                head, chunk = chunk.cut(fullest.free)
                fullest.add(head)
            yield fullest
        best_index = bisect_left(buffers, chunk.length, key=free_space)
        buffer = (
            buffers.pop(best_index)
            if best_index < len(buffers)
            else SequenceBuffer(self.capacity)
        )
        buffer.add(chunk)
        if buffer.free:
            insort(buffers, buffer, key=free_space)
        else:
            yield buffer


def pack_documents(
    docs: DataFrame,
    packer: BestFitPacker = BestFitPacker(),
    *,
    end_id: int,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenise each row, append ``end_id`` and pack into sequences, returning one row per chunk.

    A chunk holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start`` and
    stored in ``ids`` as a binary ``ID_TYPE`` array. It is placed at ``offset`` in sequence
    ``sequence_id``, whose chunks are contiguous. Sequence ids are unique but not consecutive.

    Every token appears in exactly one chunk, including those of duplicate rows and rows without a
    ``doc_id``. A null or empty text produces only ``end_id``. An empty input produces no chunks.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = encoder_for(tokenizer.value)
        partition_id = TaskContext.get().partitionId()
        documents = (
            _document_to_chunk(doc_id, encoder.encode(text, end_id))
            for doc_id, text in rows
        )
        underfilled: list[SequenceBuffer] = []
        for row in _sequences_to_rows(
            packer.pack(documents, underfilled), series=2 * partition_id
        ):
            yield *row, None
        for row in _sequences_to_rows(underfilled, series=0):
            yield *row, partition_id // _MERGE_FAN_IN

    def merge_underfilled(rows: Iterator[tuple]) -> Iterator[tuple]:
        for merge_group, group_rows in groupby(rows, itemgetter(0)):
            chunks = (
                DocumentChunk(*fields, memoryview(ids))
                for _, *fields, ids in group_rows
            )
            yield from _sequences_to_rows(
                packer.merge(chunks), series=2 * merge_group + 1
            )

    chunks = materialize_to_parquet(
        map_rows(
            select_texts(docs), pack_partition, f"{_PIECE_SCHEMA}, merge_group int"
        )
    )
    chunks_to_merge = (
        chunks.filter(F.col("merge_group").isNotNull())
        .repartition("merge_group")
        .sortWithinPartitions("merge_group", F.desc("length"), "doc_id", "start", "ids")
        .select("merge_group", *DocumentChunk._fields)
    )
    packed_chunks = chunks.filter(F.col("merge_group").isNull()).drop("merge_group")
    return packed_chunks.unionByName(
        map_rows(chunks_to_merge, merge_underfilled, _PIECE_SCHEMA)
    )


def _document_to_chunk(doc_id: int | None, ids: bytes) -> DocumentChunk:
    return DocumentChunk(doc_id, 0, len(ids) // ID_TYPE.itemsize, memoryview(ids))


def _sequences_to_rows(
    buffers: Iterable[SequenceBuffer], series: int
) -> Iterator[tuple]:
    """Yield one row per chunk. Each ``series`` uses a separate range of sequence ids."""
    for sequence_id, buffer in enumerate(buffers, start=series << 32):
        offset = 0
        for chunk in buffer.pieces:
            yield *chunk._replace(
                ids=bytes(chunk.ids)
            ), chunk.length, sequence_id, offset
            offset += chunk.length

"""Harmonic bin packing of documents into training sequences.

Implements Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (JACM 1985). A piece that fits in
a sequence k times, but not k + 1 times, belongs to size class k, and a class-k sequence is full
once it has k pieces. Only the last class, which holds the shortest pieces, is filled by length.
Each task keeps one open sequence per class and runs independently, so no shuffle is needed.

A piece near the minimum length of its class would waste much of its slot. In that case the
document is split at the slot size of the next class, and the remainder is reclassified.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from duebook.llm.frames import text_or_empty
from duebook.llm.tokens import Encoder, Vocabulary

# Size class for sequences built from the pieces still in open bins at the end of a task.
LEFTOVER_CLASS = 0

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES = pa.schema(
    {
        "sequence_id": pa.int64(),
        "size_class": pa.int32(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "ids": pa.binary(),
    }
)
_SEQUENCES_PER_BATCH = 256
_SEQUENCES_PER_PARTITION = 2**32


class Piece(NamedTuple):
    """A contiguous slice of one document's token IDs."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass(frozen=True)
class HarmonicPackingConfig:
    """Settings for packing sequences of up to ``capacity`` tokens using ``classes`` size classes.

    A document is split if it would leave more than a ``slack`` fraction of its slot empty. This
    bounds the padding in every sequence that is filled by piece count. With a slack of 1, only
    documents longer than a sequence are split.
    """

    capacity: int = 4096
    classes: int = 32
    slack: float = 0.04

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or not 0 <= self.slack <= 1:
            raise ValueError(
                "capacity and classes must be positive, and slack from 0 to 1"
            )

    def class_of(self, length: int) -> int:
        """Return the size class: how many such pieces fit in a sequence, capped at ``classes``."""
        return min(self.capacity // length, self.classes)

    def first_cut(self, remaining: int) -> int:
        """Return the length of the next piece of a document with ``remaining`` tokens left."""
        length = min(remaining, self.capacity)
        size_class = self.class_of(length)
        if size_class == self.classes or length >= (1 - self.slack) * (
            self.capacity // size_class
        ):
            return length
        return self.capacity // (size_class + 1)

    def fill(
        self, documents: Iterable[tuple[int, np.ndarray]]
    ) -> Iterator[tuple[int, list[Piece]]]:
        """Yield ``(size_class, pieces)`` for each sequence as soon as it is full."""
        open_bins = {size_class: [] for size_class in range(1, self.classes + 1)}
        last_bin_remaining = self.capacity
        for piece in self._cut(documents):
            size_class = self.class_of(len(piece.ids))
            if size_class == self.classes:
                if len(piece.ids) > last_bin_remaining:
                    yield size_class, open_bins[size_class]
                    open_bins[size_class], last_bin_remaining = [], self.capacity
                last_bin_remaining -= len(piece.ids)
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class < self.classes:
                yield size_class, open_bins[size_class]
                open_bins[size_class] = []
        yield from self._join(
            [piece for pieces in open_bins.values() for piece in pieces]
        )

    def _cut(self, documents: Iterable[tuple[int, np.ndarray]]) -> Iterator[Piece]:
        for doc_id, token_ids in documents:
            start = 0
            while start < len(token_ids):
                end = start + self.first_cut(len(token_ids) - start)
                yield Piece(doc_id, start, len(token_ids), token_ids[start:end])
                start = end

    def _join(self, leftovers: list[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Pack the pieces left in open bins using first-fit decreasing."""
        pending = sorted(leftovers, key=lambda piece: -len(piece.ids))
        while pending:
            packed = []
            deferred = []
            remaining_capacity = self.capacity
            for piece in pending:
                if len(piece.ids) <= remaining_capacity:
                    packed.append(piece)
                    remaining_capacity -= len(piece.ids)
                else:
                    deferred.append(piece)
            yield LEFTOVER_CLASS, packed
            pending = deferred


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: HarmonicPackingConfig = HarmonicPackingConfig(),
) -> DataFrame:
    """Tokenize each full ``text``, append an EOS token, and return one row per packed sequence.

    ``ids`` holds the sequence's unpadded token IDs as little-endian uint32 values, and ``pieces``
    records the ``doc_id``, token range and sequence offset of each piece. ``sequence_id`` is
    unique but not consecutive. Each partition is packed in a deterministic order, so a retried
    task produces the same sequences.

    Null or empty text yields only the EOS token, and very long text spans multiple sequences. All
    rows are packed, including duplicates and rows with a null ID. Other columns are ignored. Empty
    input produces no sequences.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary.definition())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = Encoder(vocabulary, vocab_broadcast.value).documents(batches)
        indexed_sequences = enumerate(config.fill(documents))
        rows = (
            _build_sequence_row(sequence_id, *sequence)
            for sequence_id, sequence in indexed_sequences
        )
        while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCES)

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    id_offset = spark_partition_id().cast("bigint") * _SEQUENCES_PER_PARTITION
    return (
        texts.sortWithinPartitions(xxhash64("doc_id"), "text")
        .mapInArrow(pack_partition, from_arrow_schema(_SEQUENCES))
        .withColumn("sequence_id", id_offset + col("sequence_id"))
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output to one row per piece, with its ``ids`` and their CRC-32."""
    return (
        sequences.selectExpr("sequence_id", "size_class", "ids", "inline(pieces)")
        .withColumn("ids", expr("substring(ids, 4 * offset + 1, 4 * length)"))
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "crc32(ids) AS ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "size_class",
            "ids",
        )
    )


def _build_sequence_row(sequence_id: int, size_class: int, pieces: list[Piece]) -> dict:
    offsets = accumulate((len(piece.ids) for piece in pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "pieces": [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets)
        ],
        "ids": np.concatenate([piece.ids for piece in pieces], dtype="<u4").tobytes(),
    }

"""Harmonic bin packing of tokenised documents into fixed-capacity sequences.

A piece whose length lies in (capacity / (k + 1), capacity / k] belongs to size class k, and a sequence of class k
holds exactly k pieces; the last class packs all shorter pieces using next-fit (Lee and Lee,
"A simple on-line bin-packing algorithm", 1985). Each task keeps one open sequence per class and shares no state
with other tasks, so the job runs in a single pass without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlake.llm.corpus import doc_id, sanitized_text
from ledgerlake.llm.tokens import ID_TYPE, Encoder, SharedTokenizer
from ledgerlake.llm.words import iter_text_slices

_SEQUENCES_PER_WORKER = 2**32
_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "start", "length", "doc_tokens"], pa.int64()),
        "ids": pa.binary(),
        **dict.fromkeys(["sequence_id", "offset"], pa.int64()),
        "size_class": pa.int32(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class HarmonicBins:
    """Bin-packing state for one task, with at most one open sequence per size class."""

    def __init__(self, capacity: int, classes: int, max_slack: int):
        self._capacity = capacity
        self._classes = classes
        self._max_slack = max_slack
        self._open: dict[int, list[Piece]] = defaultdict(list)

    def size_class(self, length: int) -> int:
        """Return how many pieces of this length fit in a sequence, capped at the last size class."""
        return min(self._capacity // length, self._classes)

    def cut(self, document_id: int | None, token_ids: np.ndarray) -> Iterator[Piece]:
        """Split a document into full-sequence pieces, then pieces leaving at most ``max_slack`` of a slot unused."""
        start = 0
        while start < len(token_ids):
            length = min(len(token_ids) - start, self._capacity)
            size_class = self.size_class(length)
            if (
                size_class < self._classes
                and self._capacity // size_class - length > self._max_slack
            ):
                length = self._capacity // (size_class + 1)
            yield Piece(
                document_id,
                start,
                length,
                len(token_ids),
                token_ids[start : start + length].tobytes(),
            )
            start += length

    def add(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to its size class and return the sequence closed as a result, if any."""
        size_class = self.size_class(piece.length)
        sequence = self._open[size_class]
        if size_class == self._classes and not self._fits(sequence, piece):
            self._open[size_class] = [piece]
            return sequence
        sequence.append(piece)
        return (
            self._open.pop(size_class)
            if len(sequence) == size_class < self._classes
            else None
        )

    def close(self) -> list[list[Piece]]:
        """Flush the open sequences, repacked first-fit decreasing to avoid a partly filled sequence per class."""
        merged: list[list[Piece]] = []
        for piece in sorted(
            (piece for pieces in self._open.values() for piece in pieces),
            key=lambda p: -p.length,
        ):
            target = next(
                (sequence for sequence in merged if self._fits(sequence, piece)), None
            )
            if target is None:
                merged.append([piece])
            else:
                target.append(piece)
        self._open.clear()
        return merged

    def _fits(self, sequence: list[Piece], piece: Piece) -> bool:
        return (
            sum(packed.length for packed in sequence) + piece.length <= self._capacity
        )


def _to_record_batch(
    sequences: Iterable[list[Piece]], sequence_ids: Iterator[int], bins: HarmonicBins
) -> pa.RecordBatch:
    rows = []
    for sequence, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in sequence:
            rows.append((*piece, sequence_id, offset, bins.size_class(piece.length)))
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECE_SCHEMA)))


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    classes: int = 12,
    max_slack: int = 32,
) -> DataFrame:
    """Tokenise the documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    token ``ids`` as bytes, and its ``sequence_id``, ``offset`` and ``size_class``. Each token is in exactly one piece.

    ``max_slack`` trades splitting against padding: a piece that would leave more of its slot unused is split to fill a
    slot of the next class exactly. With ``max_slack=capacity``, only documents longer than a sequence are split.

    Null or empty text produces only ``end_id``. Rows are not deduplicated, and null document ids are preserved.
    Other columns are ignored, and empty input produces no pieces. Rows are sorted within each partition so that a
    retried task builds the same sequences.
    """
    if capacity < 1 or classes < 1 or max_slack < 0:
        raise ValueError(
            "capacity and classes must be positive, and max_slack not negative"
        )
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        bins = HarmonicBins(capacity, classes, max_slack)
        sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_WORKER)
        end_token = np.array([end_id], ID_TYPE)
        for batch in iter_text_slices(batches):
            encoder = encoder or Encoder(tokenizer)
            token_ids, bounds = encoder.encode(batch["text"])
            pieces = (
                piece
                for document_id, (start, end) in zip(
                    batch["doc_id"].to_pylist(), pairwise(bounds)
                )
                for piece in bins.cut(
                    document_id, np.concatenate([token_ids[start:end], end_token])
                )
            )
            yield _to_record_batch(
                filter(None, map(bins.add, pieces)), sequence_ids, bins
            )
        yield _to_record_batch(bins.close(), sequence_ids, bins)

    # Sort by hash so that documents with adjacent ids, which are often related, are not packed together.
    sorted_df = documents.select(doc_id(), sanitized_text()).sortWithinPartitions(
        xxhash64("doc_id"), "text"
    )
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per training sequence, with its ``length``, ``piece_offsets`` and token ``ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two, which can be batched as is.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    length = col("length")
    sorted_pieces = col("pieces")
    token_ids = aggregate(
        sorted_pieces.ids, lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    byte_length = (
        when(bit_count(length) == 1, length).otherwise(capacity) * ID_TYPE.itemsize
    )
    padded_ids = rpad(
        token_ids, byte_length.cast("int"), lit(np.array([pad_id], ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        length,
        sorted_pieces.offset.alias("piece_offsets"),
        padded_ids.alias("ids"),
    )

"""Vectorised word and line tokenisation over the UTF-8 bytes of a batch of texts."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20
WHITESPACE = b" \t\n\v\f\r"


def build_byte_table(value_fn: Callable[[int], int]) -> bytes:
    """Build a 256-entry lookup table by applying ``value_fn`` to each byte value."""
    return bytes(value_fn(byte) for byte in range(256))


NOT_SPACE = build_byte_table(lambda byte: byte not in WHITESPACE)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with a few megabytes of ``text`` each, to bound per-task memory usage."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks and would otherwise retain freed memory in the Arrow pool.
        pa.default_memory_pool().release_unused()


def bounds_to_range_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the range index of each item, given the bounds of consecutive ranges."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive ranges with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def dictionary_encode_slices(
    data: np.ndarray, bounds: np.ndarray
) -> pa.DictionaryArray:
    """Dictionary-encode the strings delimited by the byte offsets in ``bounds``."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_string(), len(bounds) - 1, buffers
    ).dictionary_encode()


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``vocabulary[ids[i]]`` at bytes ``starts[i]:ends[i]``; ``bounds`` holds per-text word offsets."""

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray


@dataclass(frozen=True)
class Lines:
    """Lines with at least one word: starting byte offsets, per-line word offsets and per-text line offsets."""

    starts: np.ndarray
    word_bounds: np.ndarray
    bounds: np.ndarray


class TextBuffer:
    """Non-null strings in a contiguous byte buffer; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def look_up(self, table: bytes) -> np.ndarray:
        """Map every byte through a lookup table from ``build_byte_table``."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def words(self, word_bytes: bytes = NOT_SPACE) -> Words:
        """Tokenise each text into maximal runs of the bytes flagged in the ``word_bytes`` lookup table."""
        is_word_byte = self.look_up(word_bytes).view(bool)
        is_boundary = np.zeros(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        words = dictionary_encode_slices(
            self.data[is_word_byte], lengths_to_bounds(ends - starts)
        )
        return Words(
            starts,
            ends,
            words.indices.to_numpy(),
            words.dictionary,
            np.searchsorted(starts, self.bounds),
        )

    def lines(self, words: Words) -> Lines:
        """Split each text on line feeds and return the lines containing at least one of ``words``."""
        line_offsets = np.union1d(
            self.bounds, np.flatnonzero(self.data == ord("\n")) + 1
        )
        first_word_idx = np.searchsorted(words.starts, line_offsets)
        non_empty_idx = np.flatnonzero(np.diff(first_word_idx))
        word_bounds = np.append(first_word_idx[non_empty_idx], len(words.ids))
        return Lines(
            line_offsets[non_empty_idx],
            word_bounds,
            np.searchsorted(line_offsets[non_empty_idx], self.bounds),
        )

    def character_offsets(
        self, text_idx: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert ``byte_offsets`` to code point offsets relative to the start of each text in ``text_idx``."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.bounds - np.searchsorted(continuation_offsets, self.bounds)
        return (
            byte_offsets
            - np.searchsorted(continuation_offsets, byte_offsets)
            - text_starts[text_idx]
        ).astype(np.int32)

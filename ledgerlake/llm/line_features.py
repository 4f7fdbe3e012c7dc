"""Line-level features for the quality model: length, character class ratios and repetition."""

from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from ledgerlake.llm.words import (
    WHITESPACE,
    TextBuffer,
    build_byte_table,
    bounds_to_range_ids,
)

_LETTER, _CAPITAL, _DIGIT, _STOP, _EXCLAMATION, _PAUSE, _SYMBOL, _UNCOUNTED = _KINDS = (
    range(8)
)
_CHARS_BY_CLASS = {
    _CAPITAL: ascii_uppercase,
    _DIGIT: digits,
    _STOP: ".",
    _EXCLAMATION: "!?",
    _PAUSE: ",;:'\"()-",
}
_SHORT_WORD_BYTES = 3
_GRAM_BITS = np.uint64(36)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

FEATURE_NAMES = (
    "log_characters",
    "log_words",
    *("letters", "capitals", "digits", "stops", "exclamations", "pauses", "symbols"),
    "short_words",
    "words_without_letter",
    "repeated_words",
    "repeated_triples",
    "starts_with_capital",
    "ends_with_stop",
)


def _classify_byte(byte: int) -> int:
    if byte in WHITESPACE or byte & 0xC0 == 0x80:
        return _UNCOUNTED
    if byte >= 0x80 or chr(byte).islower():
        return _LETTER
    return next(
        (
            char_class
            for char_class, chars in _CHARS_BY_CLASS.items()
            if chr(byte) in chars
        ),
        _SYMBOL,
    )


_BYTE_CLASSES = build_byte_table(_classify_byte)


def _count_repeated_ngrams(
    word_ids: np.ndarray, line_ids: np.ndarray, ngram_size: int, num_lines: int
) -> np.ndarray:
    """Count the word n-grams in each line that duplicate an earlier n-gram in the same line."""
    num_ngrams = max(len(word_ids) - ngram_size + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes = (
            hashes + word_ids[offset : offset + num_ngrams].astype(np.uint64)
        ) * _HASH_MULTIPLIER
    keys = (line_ids[:num_ngrams].astype(np.uint64) << _GRAM_BITS) | (
        hashes >> (np.uint64(64) - _GRAM_BITS)
    )
    keys = np.sort(keys[line_ids[:num_ngrams] == line_ids[ngram_size - 1 :]])
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> _GRAM_BITS).astype(np.int64),
        minlength=num_lines,
    )


def extract_line_features(
    column: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features (in ``FEATURE_NAMES`` order), visible character counts and per-text bounds of non-blank lines."""
    texts = TextBuffer(column)
    words = texts.words()
    lines = texts.lines(words)
    num_lines = len(lines.starts)
    if not num_lines:
        return np.zeros((0, len(FEATURE_NAMES)), np.float32), np.zeros(0), lines.bounds

    byte_classes = texts.look_up(_BYTE_CLASSES)
    class_counts = [
        np.add.reduceat(byte_classes == char_class, lines.starts, dtype=np.int32)
        for char_class in _KINDS
        if char_class != _UNCOUNTED
    ]
    char_counts = sum(class_counts)
    word_counts = np.diff(lines.word_bounds)
    first_words = lines.word_bounds[:-1]
    line_ids = bounds_to_range_ids(lines.word_bounds)
    starts_with_letter = byte_classes[words.starts] <= _CAPITAL
    is_short = starts_with_letter & (words.ends - words.starts <= _SHORT_WORD_BYTES)
    features = [
        np.log(char_counts),
        np.log(word_counts),
        *(counts / char_counts for counts in class_counts),
        *(
            np.add.reduceat(flags, first_words, dtype=np.int32) / word_counts
            for flags in (is_short, ~starts_with_letter)
        ),
        *(
            _count_repeated_ngrams(words.ids, line_ids, ngram_size, num_lines)
            / word_counts
            for ngram_size in (1, 3)
        ),
        byte_classes[words.starts[first_words]] == _CAPITAL,
        byte_classes[words.ends[lines.word_bounds[1:] - 1] - 1] == _STOP,
    ]
    return np.column_stack(features).astype(np.float32), char_counts, lines.bounds

"""Encode text as little-endian unsigned 32-bit token ids using a ``tokenizers`` definition."""

import json
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerlake.llm.words import (
    TextBuffer,
    lengths_to_bounds,
    build_byte_table,
    dictionary_encode_slices,
)

ID_TYPE = np.dtype("<u4")
MAX_CACHED_BYTES = 48 * 2**20
_WORDS_PER_CALL = 256
# The regex that the byte-level pre-tokenizer uses to split text.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# UTF-8 lead bytes that can start a non-ASCII whitespace character.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_BEGINS_WORD = build_byte_table(
    lambda byte: byte > ord(" ") and byte not in _WIDE_SPACE_LEADS
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _splits_before_words(definition: dict) -> bool:
    """Return whether the space before a word is always a token boundary, as in plain byte-level BPE."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and "merges" in model
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _parse_merge_ranks(text: str) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return None if rank-based merging may not reproduce the tokenizer.

    Merging the pair with the lowest id first is equivalent for a byte-level BPE whose ids follow the merge order and
    whose tokens encode to themselves.
    """
    definition = json.loads(text)
    if not _splits_before_words(definition):
        return None
    vocab = definition["model"]["vocab"]
    model = Tokenizer.from_str(text).model
    merged = ["".join(pair).replace(" ", "") for pair in definition["model"]["merges"]]
    if any(vocab[a] >= vocab[b] for a, b in pairwise(merged)) or any(
        len(model.tokenize(token)) > 1 for token in merged
    ):
        return None
    # Printable bytes map to themselves; the rest map to consecutive code points starting at 256.
    alphabet = set(ByteLevel.alphabet())
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
    )
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in [*alphabet, *merged]
    }


def _mark_spaces_before_words(texts: TextBuffer) -> np.ndarray:
    """Return a per-byte mask of spaces that are followed by a visible character in the same text."""
    mask = np.zeros(len(texts.data) + 1, bool)
    mask[:-2] = (texts.data[:-1] == ord(" ")) & texts.look_up(_BEGINS_WORD)[1:].view(
        bool
    )
    mask[texts.bounds - 1] = False
    return mask


class SharedTokenizer:
    """A tokenizer definition, read once and broadcast to the executors. Its size does not depend on the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        ranks = _parse_merge_ranks(definition)
        self.by_word = ranks is not None
        self.vocabulary = spark.sparkContext.broadcast(ranks or definition)


class Encoder:
    """Per-task tokenizer that encodes special token strings as ordinary text.

    When the ids would be identical, it encodes each distinct word once with ``tiktoken`` and reuses the result for
    every occurrence. This is many times faster than running ``tokenizers`` on the full text.
    """

    def __init__(self, shared_tokenizer: SharedTokenizer):
        self._by_word = shared_tokenizer.by_word
        vocabulary = shared_tokenizer.vocabulary.value
        if self._by_word:
            encoding = Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=vocabulary,
                special_tokens={},
            )
            self._ids_of = encoding.encode_ordinary
            self._token_bytes = np.bincount(
                list(vocabulary.values()), list(map(len, vocabulary))
            ).astype(np.int64)
            self._known_words = pa.array([], pa.large_string())
            self._known_ids = pa.array([], pa.large_binary())
        else:
            tokenizer = Tokenizer.from_str(vocabulary)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._ids_of = lambda text: tokenizer.encode(
                text, add_special_tokens=False
            ).ids

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids = [self._ids_of(text.as_py()) for text in column]
            return np.fromiter(chain(*ids), ID_TYPE), lengths_to_bounds(
                np.array(list(map(len, ids)))
            )
        texts = TextBuffer(column)
        is_boundary = _mark_spaces_before_words(texts)
        is_boundary[texts.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = dictionary_encode_slices(texts.data, word_bounds)
        encoded = TextBuffer(
            self._encode_distinct(words.dictionary).take(words.indices)
        )
        return (
            encoded.data.view(ID_TYPE),
            encoded.bounds[np.searchsorted(word_bounds, texts.bounds)]
            // ID_TYPE.itemsize,
        )

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. New words are cached until the cache is full; frequent words appear early."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_ids) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_new(uncached_words)])
        if self._known_words.nbytes + self._known_ids.nbytes < MAX_CACHED_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_new(self, column: pa.Array) -> pa.Array:
        """Encode words in concatenated batches to amortize call overhead, then split the ids by token byte lengths."""
        words = TextBuffer(column)
        is_batch_start = ~_mark_spaces_before_words(words)[words.bounds]
        is_batch_start[::_WORDS_PER_CALL] = True
        batches = (
            words.data[low:high].tobytes().decode()
            for low, high in pairwise(words.bounds[is_batch_start])
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, batches)), ID_TYPE)
        bounds = (
            np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), words.bounds)
            * ID_TYPE.itemsize
        )
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(column),
            [None, pa.py_buffer(bounds), pa.py_buffer(ids)],
        )

"""Deduplicate text by hashing lines and paragraph-length passages.

Each unit is normalised and hashed, the digests are grouped across the corpus, and all but the first occurrence are
removed. There are two kinds of deduplication unit:

- lines, which match boilerplate and copied paragraphs exactly;
- paragraph-length windows, which match passages pasted into the middle of a line. Their start positions (anchors) are
  content-defined: the window with the minimum hash in each run of consecutive windows is selected (Schleimer,
  Wilkerson and Aiken, "Winnowing", 2003). Identical passages therefore produce the same units at any offset.

Digests are 96 bits wide, so collisions are unlikely even among trillions of units. Only digests and offsets are
shuffled to find duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgerlake.llm.corpus import id_rank, row_struct, sanitized_text
from ledgerlake.llm.words import (
    WHITESPACE,
    TextBuffer,
    Words,
    bounds_to_range_ids,
    iter_text_slices,
)
from ledgerlake.operators.joins import join_on_id

_UNIT_SCHEMA = "digest long, check int, id_rank long, text_check int, start int, end int, is_repeat boolean"
_WHITESPACE_CHARS = WHITESPACE.decode()


@dataclass(frozen=True)
class DedupUnitConfig:
    """Size thresholds for deduplication units.

    Lines shorter than ``min_line_words`` words are ignored because they repeat by chance. A duplicate passage of at
    least ``passage_words`` words is always detected; if it starts or ends mid-line, fewer than ``anchor_words`` of its
    words remain at that end.
    """

    min_line_words: int = 4
    passage_words: int = 50
    anchor_words: int = 16

    def __post_init__(self):
        if (
            self.min_line_words < 1
            or not 0 < 2 * self.anchor_words <= self.passage_words + 1
        ):
            raise ValueError(
                "sizes must be positive, and a passage must span two anchors"
            )

    @property
    def window_words(self) -> int:
        """Window size in words, which is also the shortest duplicate that can be removed from within a line."""
        return self.passage_words - self.anchor_words + 1


def _hash_words(words: Words) -> np.ndarray:
    """Hash each word after NFKD normalisation and lowercasing. Whitespace between words is ignored."""
    normalized = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD")).cast(
        pa.large_binary()
    )
    return np.fromiter(
        map(xxh3_64_intdigest, normalized.to_numpy(zero_copy_only=False)), np.uint64
    )[words.ids]


def _select_anchors(
    hashes: np.ndarray, words: Words, config: DedupUnitConfig
) -> np.ndarray:
    """Return the starting word index of each window selected by winnowing."""
    if len(hashes) < config.passage_words:
        return np.zeros(0, np.int64)
    text_ids = bounds_to_range_ids(words.bounds)
    prefix_sums = np.cumsum(np.concatenate([np.zeros(1, np.uint64), hashes]))
    window_hashes = (
        prefix_sums[config.window_words :] - prefix_sums[: -config.window_words]
    )
    min_offsets = sliding_window_view(window_hashes, config.anchor_words).argmin(axis=1)
    is_anchor = np.zeros(len(window_hashes), bool)
    is_anchor[
        (min_offsets + np.arange(len(min_offsets)))[
            text_ids[: len(min_offsets)] == text_ids[config.passage_words - 1 :]
        ]
    ] = True
    # In a run of one repeated word, all windows tie on the same hash. A sparse subset still covers the run.
    run_ids = np.cumsum(np.diff(hashes, prepend=hashes[0]) != 0)
    is_single_word_run = (
        run_ids[config.window_words + 1 :] == run_ids[: -config.window_words - 1]
    )
    interior = np.flatnonzero(is_single_word_run & is_anchor[:-2] & is_anchor[2:]) + 1
    is_anchor[
        interior[
            (interior - words.bounds[text_ids[interior]]) % config.anchor_words > 0
        ]
    ] = False
    return np.flatnonzero(is_anchor)


def _equals_previous(values: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(values), bool)
    mask[1:] = values[1:] == values[:-1]
    return mask


def _hash_units(batch: pa.RecordBatch, config: DedupUnitConfig) -> pa.RecordBatch:
    """Hash the units in a batch and flag those that duplicate an earlier unit in the same batch."""
    texts = TextBuffer(batch["text"])
    words = texts.words()
    hashes = _hash_words(words)
    line_bounds = texts.lines(words).word_bounds
    anchors = _select_anchors(hashes, words, config)
    line_indices = np.flatnonzero(np.diff(line_bounds) >= config.min_line_words)
    unit_starts = np.concatenate([line_bounds[line_indices], anchors])
    unit_ends = np.concatenate(
        [line_bounds[line_indices + 1], anchors + config.window_words]
    )

    view = memoryview(hashes)
    digests = b"".join(
        [
            xxh3_128_digest(view[low:high])
            for low, high in zip(unit_starts.tolist(), unit_ends.tolist())
        ]
    )
    digest = np.frombuffer(digests, np.int64)[::2]
    check = np.frombuffer(digests, np.int32)[2::4]
    text_ids = np.searchsorted(words.bounds, unit_starts, side="right") - 1
    start, end = texts.character_offsets(
        text_ids, np.stack([words.starts[unit_starts], words.ends[unit_ends - 1]])
    )
    rank, text_check = (
        batch[name].to_numpy()[text_ids] for name in ("id_rank", "text_check")
    )
    columns = {
        "digest": digest,
        "check": check,
        "id_rank": rank,
        "text_check": text_check,
        "start": start,
        "end": end,
    }
    sorted_batch = pa.record_batch(columns).sort_by(
        [(name, "ascending") for name in columns]
    )

    matches_previous = {
        name: _equals_previous(sorted_batch[name].to_numpy()) for name in columns
    }
    flagged_batch = sorted_batch.append_column(
        "is_repeat", pa.array(matches_previous["digest"] & matches_previous["check"])
    )
    # A unit that also matches the previous one's position comes from a duplicate row and is the same occurrence.
    return flagged_batch.filter(~np.all(list(matches_previous.values()), axis=0))


def _row_key() -> list[Column]:
    return [id_rank(), F.hash("text").alias("text_check")]


def _find_duplicate_spans(documents: DataFrame, config: DedupUnitConfig) -> DataFrame:
    """For each row key, collect the ``spans`` of units that duplicate an earlier occurrence."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_hash_units(batch, config) for batch in iter_text_slices(batches))

    units = documents.select(*_row_key(), sanitized_text()).mapInArrow(
        hash_batches, _UNIT_SCHEMA
    )
    # Units already flagged as duplicates need no ranking, so re-key them by position to avoid skew. Even for a hot
    # key, the window partition then holds only one occurrence per batch of a few megabytes.
    position_cols = ["id_rank", "text_check", "start"]
    rekeyed = units.withColumn(
        "digest",
        when(col("is_repeat"), xxhash64(*position_cols)).otherwise(col("digest")),
    )
    ranked = rekeyed.withColumn(
        "rank",
        F.rank().over(Window.partitionBy("digest", "check").orderBy(*position_cols)),
    )
    duplicates = ranked.filter(col("is_repeat") | (col("rank") > 1))
    return duplicates.groupBy("id_rank", "text_check").agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def remove_spans(
    text: str, spans: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove the word-aligned ``spans`` from ``text`` and return the result with the disjoint ranges removed.

    Whitespace is kept on whichever side of a removed span has more line breaks. At the start or end of the text,
    it is dropped on both sides.
    """
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and not text[merged[-1][1] : start].strip(_WHITESPACE_CHARS):
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    bounds = [0, *(offset for span in merged for offset in span), len(text)]
    fragments = [text[low:high] for low, high in zip(bounds[::2], bounds[1::2])]
    removed_ranges = []
    for index, (start, end) in enumerate(merged):
        before = fragments[index]
        after = fragments[index + 1]
        head = before.rstrip(_WHITESPACE_CHARS)
        tail = after.lstrip(_WHITESPACE_CHARS)
        keep_left_whitespace = before.count("\n", len(head)) >= after.count(
            "\n", 0, len(after) - len(tail)
        )
        fragments[index] = before if head and tail and keep_left_whitespace else head
        fragments[index + 1] = (
            after if head and tail and not keep_left_whitespace else tail
        )
        removed_ranges.append(
            (
                start - len(before) + len(fragments[index]),
                end + len(after) - len(fragments[index + 1]),
            )
        )
    return "".join(fragments), removed_ranges


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    flat_spans = list(
        zip(
            *(spans.values.field(name).to_numpy().tolist() for name in ("start", "end"))
        )
    )
    bounds = spans.offsets.to_numpy()
    results = [
        (
            remove_spans(text.as_py(), flat_spans[low:high])
            if text.is_valid
            else (None, [])
        )
        for text, low, high in zip(texts, bounds, bounds[1:])
    ]
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        results, pa.struct({"text": pa.string(), "removed": pa.list_(span_type)})
    )


def remove_duplicate_spans(
    documents: DataFrame,
    config: DedupUnitConfig = DedupUnitConfig(),
    spans_column: str = "removed",
) -> DataFrame:
    """Remove duplicate lines and passages from ``text``, keeping the first occurrence of each.

    Occurrences are ordered by ``doc_id`` (nulls last) and then by offset, so duplicates within a document are also
    removed. Matching ignores case, spacing and Unicode compatibility forms. ``spans_column`` lists the removed spans as
    code point ranges in the original text; it overwrites any column of that name, and all other columns are preserved.

    Every row is returned. Rows without duplicates, including null or empty texts, are unchanged; a fully duplicated
    text becomes empty. Rows with the same id and text count as one occurrence and get the same result. Empty input
    returns no rows.
    """
    rows = documents.select(*_row_key(), row_struct())
    with_spans = join_on_id(
        rows, _find_duplicate_spans(documents, config), ["id_rank", "text_check"]
    )
    # Only texts with spans to remove are sent to the Python UDF.
    affected_text = when(col("spans").isNotNull(), make_valid_utf8("row.text"))
    dedup_result = arrow_udf(
        _remove_spans_batch, "text string, removed array<struct<start int, end int>>"
    )(affected_text, "spans")
    row = col("row").withField("text", coalesce("cut.text", "row.text"))
    output_row = row.withField(spans_column, col("cut.removed"))
    return (
        with_spans.select("row", dedup_result.alias("cut"))
        .select(output_row.alias("row"))
        .select("row.*")
    )

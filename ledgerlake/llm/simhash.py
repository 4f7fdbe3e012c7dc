"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, so exact copies of a text add no search cost.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from xxhash import xxh64_intdigest

from ledgerlake.graph.components import connected_components
from ledgerlake.llm.corpus import doc_id, id_rank, text_hash, row_struct, sanitized_text
from ledgerlake.llm.pivots import FINGERPRINT_BITS, link_fingerprints
from ledgerlake.operators.joins import join_on_id
from ledgerlake.workspace import materialize

HASH_SEED = 42
# Match up to 256 KiB plus the rest of the current word, so a large text is never split into words all at once.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def _hash_shingles(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    words: list[bytes] = []
    is_short = True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        is_short = is_short and len(words) < shingle_words
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        yield np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    if is_short and words:
        yield np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts. A text
    with fewer than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for hashes in _hash_shingles(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words)
                for text in batch["text"].cast(pa.large_binary())
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    rows = documents.select(doc_id(), text_hash(), sanitized_text())
    return materialize(
        rows.mapInArrow(
            fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
        ),
        "fingerprints",
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` row and its connected component ``label``."""
    first_row = F.min(struct(id_rank(), "text_hash", "doc_id")).alias("first")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(first_row), "distinct-fingerprints"
    )
    edges = link_fingerprints(distinct_fingerprints, max_distance, max_bucket)
    components = connected_components(
        distinct_fingerprints.withColumnRenamed("fingerprint", "node"), edges
    )
    return components.withColumnRenamed("node", "fingerprint")


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. The result is exact.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Rows with a null id are included, and
    their ``component_id`` is null only if every id in the group is null. Duplicate rows are all returned, other
    columns are ignored, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    members = materialize(
        _cluster_fingerprints(fingerprints, max_distance, max_bucket), "members"
    )
    groups = members.groupBy("label").agg(F.min("first.doc_id").alias("component_id"))
    component_lookup = join_on_id(members, groups, "label").select(
        "fingerprint", "component_id"
    )
    return join_on_id(fingerprints, component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 1024
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from ``find_near_duplicate_groups``: the one with the lowest id."""
    members = _cluster_fingerprints(
        _compute_fingerprints(documents, shingle_words), max_distance, max_bucket
    )
    canonical_keys = (
        members.groupBy("label")
        .agg(F.min("first").alias("first"))
        .select("first.id_rank", "first.text_hash")
    )
    rows = documents.select(id_rank(), text_hash(), row_struct()).dropDuplicates(
        canonical_keys.columns
    )
    return rows.join(canonical_keys, canonical_keys.columns, "left_semi").select(
        "row.*"
    )

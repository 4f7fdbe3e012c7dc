"""Tests for SimHash fingerprints and near-duplicate groups against reference implementations."""

import re
from collections import Counter
from random import Random

import pytest
from xxhash import xxh64_intdigest

from ledgerlake.llm import plans
from ledgerlake.llm.pivots import link_fingerprints
from ledgerlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, read_records, words_of
from tests.support import collect_by_key, rows


def _reference_simhash(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
    )


def _connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def _brute_force_clusters(fingerprints, max_distance: int = 3) -> dict[int, frozenset]:
    return _connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def test_plan_matches_all_pairs_comparison(spark, small_dir, root):
    records = [
        (row["doc_id"], row["text"]) for row in read_records(small_dir, "documents")
    ]
    records += [(-doc_id - 1, f"{text.upper()} Indeed.") for doc_id, text in records]
    documents(spark, records).write.parquet(f"{root}/documents.parquet")
    fingerprints = {doc_id: _reference_simhash(text) for doc_id, text in records}
    groups = _brute_force_clusters(set(fingerprints.values()))
    min_doc_ids = {
        fingerprint: doc_id
        for doc_id, fingerprint in sorted(fingerprints.items(), reverse=True)
    }
    expected = {
        doc_id: (f"{fingerprint:016x}", min(map(min_doc_ids.get, groups[fingerprint])))
        for doc_id, fingerprint in fingerprints.items()
    }
    assert collect_by_key(plans.near_duplicates(spark, root)) == expected
    assert any(len(group) > 1 for group in groups.values())


@pytest.mark.parametrize(("distance", "max_bucket"), [(3, 1024), (3, 24), (1, 8)])
def test_linking_preserves_connectivity_in_dense_clusters_and_chains(
    spark, distance, max_bucket
):
    rng = Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre, chain = rng.getrandbits(64), [0]
    for _ in range(150):
        chain.append(
            flip_random_bits(chain[-1], rng.choice([distance, distance, distance + 1]))
        )
    dense_cluster = [flip_random_bits(centre, rng.randrange(7)) for _ in range(400)]
    fingerprints = {
        value - 2**63
        for value in [
            *chain,
            *dense_cluster,
            *(rng.getrandbits(64) for _ in range(100)),
        ]
    }
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    assert _connected_components(
        fingerprints, rows(link_fingerprints(fingerprints_df, distance, max_bucket))
    ) == _brute_force_clusters(fingerprints, distance)


def test_groups_edge_case_documents_by_text_fingerprint(odd_documents):
    fingerprints = [
        (doc_id, _reference_simhash(text)) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    min_doc_ids = {
        fingerprint: min(
            (
                doc_id
                for doc_id, candidate in fingerprints
                if candidate == fingerprint and doc_id
            ),
            default=None,
        )
        for _, fingerprint in fingerprints
    }
    grouped_rows = rows(find_near_duplicate_groups(odd_documents)).elements()
    actual = Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in grouped_rows
    )
    assert actual == Counter(
        (doc_id, fingerprint, min_doc_ids[fingerprint])
        for doc_id, fingerprint in fingerprints
    )


def test_deduplication_keeps_exactly_one_row_per_group(odd_documents):
    expected = {
        row: 1
        for row in rows(odd_documents)
        if row[0] not in (3, 5, 6) and row[:2] != (None, None)
    }
    assert rows(drop_near_duplicates(odd_documents)) == expected


def test_empty_input_produces_no_groups(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []

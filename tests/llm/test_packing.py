"""Tests for sequence packing: exact token coverage, harmonic size classes and padding overhead."""

from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlake.llm import plans, tokens
from ledgerlake.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    collect_records,
    read_records,
)
from tests.support import rows


@pytest.fixture(scope="module")
def path():
    return tokens.resolve_tokenizer_path(plans.TOKENIZER_FILE)


def _reference_encoder(tokenizer_path: str):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _validate_sequences(pieces: list[dict], capacity: int) -> list[list[dict]]:
    """Group pieces by sequence and assert that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        *offsets, length = accumulate(
            (piece["length"] for piece in sequence), initial=0
        )
        assert offsets == [piece["offset"] for piece in sequence] and length <= capacity
    return list(sequences.values())


@pytest.mark.parametrize("name", [plans.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_CACHED_BYTES", 5000)
    tokenizer_path = tokens.resolve_tokenizer_path(name)
    encoder = tokens.Encoder(tokens.SharedTokenizer(spark, tokenizer_path))
    reference_encode = _reference_encoder(tokenizer_path)
    fragments = st.sampled_from(
        [*" \n\t\r\x1c\x85  　aé中1.'🙂", "  ", " the", "'s", "<|endoftext|>"]
    )

    @settings(deadline=None, max_examples=300, database=None)
    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=4)
    )
    def assert_matches_reference(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == list(map(reference_encode, texts))

    assert_matches_reference()


def test_packs_each_token_exactly_once_with_low_padding(spark, medium_dir, path):
    reference_encode = _reference_encoder(path)
    pieces = collect_records(plans.packed_pieces(spark, medium_dir))
    tokens_by_doc = {
        row["doc_id"]: np.array([*reference_encode(row["text"]), 0], "<u4")
        for row in read_records(medium_dir, "documents")
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = tokens_by_doc[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == crc32(token_ids[start : start + piece["length"]])
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.98 * 1024 * len(_validate_sequences(pieces, 1024))


def test_size_class_k_sequence_contains_k_pieces_of_that_class(spark, path):
    corpus_df = documents(
        spark, [(doc_id, generate_text(doc_id, doc_id % 30)) for doc_id in range(600)]
    ).coalesce(1)
    pieces = collect_records(
        pack_documents(corpus_df, path, capacity=128, classes=6, max_slack=128)
    )
    assert len(pieces) == 600
    assert all(
        piece["size_class"] == min(128 // piece["length"], 6) for piece in pieces
    )
    sequence_classes = [
        [piece["size_class"] for piece in sequence]
        for sequence in _validate_sequences(pieces, 128)
    ]
    leftovers = [
        classes
        for classes in sequence_classes
        if classes != [len(classes)] * len(classes) and set(classes) != {6}
    ]
    assert len(leftovers) < 6 < len(sequence_classes) / 10


def test_edge_case_documents_round_trip_through_padded_sequences(odd_documents, path):
    pieces_df = pack_documents(odd_documents, path, capacity=96, end_id=7)
    reference_encode = _reference_encoder(path)
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(pieces_df, capacity=96, pad_id=9))
    }
    for sequence in sequences.values():
        token_ids = sequence["ids"] = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert token_ids[sequence["length"] :] == [9] * (96 - sequence["length"]) * (
            sequence["length"].bit_count() > 1
        )
    actual = Counter(
        (
            piece["doc_id"],
            piece["start"] + i,
            sequences[piece["sequence_id"]]["ids"][piece["offset"] + i],
        )
        for piece in collect_records(pieces_df)
        for i in range(piece["length"])
    )
    assert actual == Counter(
        (doc_id, *entry)
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
        for entry in enumerate([*reference_encode(text), 7])
    )


def test_packing_is_independent_of_row_order_within_partition(spark, path):
    records = [(i % 40, generate_text(i, i)) for i in range(80)]
    forward_result, reversed_result = (
        rows(pack_documents(documents(spark, ordering).coalesce(1), path))
        for ordering in (records, records[::-1])
    )
    assert forward_result == reversed_result


def test_empty_input_produces_no_sequences(no_documents, path):
    assert assemble_sequences(pack_documents(no_documents, path)).collect() == []

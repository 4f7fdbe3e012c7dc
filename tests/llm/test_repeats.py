"""Tests that line and passage deduplication keeps first occurrences and reports removed offsets."""

from collections import Counter
from random import Random

import pytest

from ledgerlake.llm import plans
from ledgerlake.llm.repeats import DedupUnitConfig, remove_spans, remove_duplicate_spans
from tests.llm.support import (
    documents,
    generate_text,
    collect_records,
    read_records,
    words_of,
)
from tests.support import collect_by_key, rows


def _clean_and_verify(spark, texts: list[str], num_partitions: int = 3) -> list[str]:
    """Return the deduplicated texts after checking them against the reported removed spans."""
    corpus_df = documents(spark, list(enumerate(texts))[::-1]).repartition(
        num_partitions
    )
    results = sorted(
        collect_records(remove_duplicate_spans(corpus_df)),
        key=lambda row: row["doc_id"],
    )
    for text, row in zip(texts, results, strict=True):
        offsets = [
            0,
            *(span[field] for span in row["removed"] for field in ("start", "end")),
            len(text),
        ]
        assert offsets == sorted(offsets)
        assert (
            "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
            == row["text"]
        )
    return [row["text"] for row in results]


@pytest.mark.parametrize("partitions", [1, 5])
def test_keeps_first_occurrence_of_duplicate_lines(spark, partitions):
    rng, seen, expected = Random(0), set(), []
    lines_per_doc = [
        [generate_text(rng.randrange(150), rng.choice([2, 4, 6])) for _ in range(5)]
        for _ in range(120)
    ]
    for lines in lines_per_doc:
        first_occurrence_mask = [
            line not in seen and line not in lines[:i] for i, line in enumerate(lines)
        ]
        expected.append(
            "\n".join(
                line
                for line, is_first in zip(lines, first_occurrence_mask)
                if is_first or len(line.split()) < 4
            )
        )
        seen.update(lines)
    assert (
        _clean_and_verify(
            spark, ["\n".join(lines) for lines in lines_per_doc], partitions
        )
        == expected
    )


def test_line_matching_normalizes_case_whitespace_and_unicode(spark):
    texts = [
        "Café ﬁnds all rights",
        "Größe 🙂\n  CAFÉ  finds\tall Rights\r\nEnde",
        "Café finds all right",
    ]
    assert _clean_and_verify(spark, texts) == [texts[0], "Größe 🙂\n  Ende", texts[2]]


def test_removes_inline_duplicate_passage_from_all_but_first_document(spark):
    passages = [[f"p{i}w{j}é" for j in range(50 + 3 * i)] for i in range(30)]
    contexts = [
        (generate_text(f"{i} left", i, 999), generate_text(f"{i} right", 90 - i, 999))
        for i in range(90)
    ]
    texts = [
        " ".join([prefix, *passages[i % 30], suffix])
        for i, (prefix, suffix) in enumerate(contexts)
    ]
    cleaned = _clean_and_verify(spark, texts)
    assert cleaned[:30] == texts[:30]
    for text, (prefix, suffix) in zip(cleaned[30:], contexts[30:]):
        assert text.startswith(prefix) and text.endswith(suffix)
        assert len(text.split()) - 90 <= 2 * (DedupUnitConfig().anchor_words - 1)


def test_preserves_short_quotes_and_collapses_long_repeated_word_runs(spark):
    quote = generate_text("quote", DedupUnitConfig().window_words - 1, 999)
    texts = [
        f"{generate_text(i, 60, 999)} left{i} {quote} right{i} {generate_text(-i, 60, 999)}"
        for i in range(1, 30)
    ]
    *cleaned_texts, collapsed_run = _clean_and_verify(
        spark, [*texts, "Start " + "again " * 5000 + "end"]
    )
    assert cleaned_texts == texts
    assert (
        collapsed_run.startswith("Start again")
        and collapsed_run.endswith("end")
        and len(collapsed_run.split()) < 60
    )


def test_no_long_duplicate_passages_remain_in_corpus(spark, medium_dir):
    def count_duplicate_ngrams(texts) -> int:
        ngram_counts = Counter(
            tuple(words[i : i + 50])
            for words in map(words_of, texts)
            for i in range(len(words) - 49)
        )
        return sum(
            count - 1 for ngram, count in ngram_counts.items() if len(set(ngram)) > 25
        )

    originals = {
        row["doc_id"]: row["text"] for row in read_records(medium_dir, "documents")
    }
    cleaned = collect_by_key(
        plans.texts_without_repeats(spark, medium_dir).select(
            "doc_id", "text", "removed_chars"
        )
    )
    assert cleaned.keys() == originals.keys()
    assert all(
        len(text) + removed_chars == len(originals[doc_id])
        for doc_id, (text, removed_chars) in cleaned.items()
    )
    assert (
        count_duplicate_ngrams(originals.values()) > 10_000
        and count_duplicate_ngrams(text for text, _ in cleaned.values()) == 0
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a\n[b]\nc", "a\nc"),
        ("[a]\nb", "b"),
        ("a\n[b]", "a"),
        ("a [b]\n\nc", "a\n\nc"),
        ("a [b] [c] d [e] f", "a d f"),
    ],
)
def test_span_removal_keeps_higher_precedence_separator(text, expected):
    unmarked_text = text.replace("[", "").replace("]", "")
    spans = [(i, i + 1) for i, char in enumerate(unmarked_text) if f"[{char}]" in text]
    assert remove_spans(unmarked_text, spans)[0] == expected


def test_edge_case_documents_are_unchanged_except_later_duplicate(
    odd_documents, no_documents
):
    expected = Counter(
        (doc_id, "" if doc_id == 3 else text, *rest)
        for doc_id, text, *rest in rows(odd_documents).elements()
    )
    assert rows(remove_duplicate_spans(odd_documents).drop("removed")) == expected
    assert remove_duplicate_spans(no_documents).collect() == []

"""End-to-end and per-stage tests for the corpus pipeline."""

from collections import Counter
from pathlib import Path
from shutil import copy

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm import __main__ as command_line
from ledgerlake.llm import plans
from ledgerlake.llm.tokens import resolve_tokenizer_path
from ledgerlake.llm.training import in_fold
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    collect_records,
    read_records,
    with_conflicting_columns,
)
from tests.support import inject_transient_failures, rows

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_removes_low_quality_text_near_duplicates_and_duplicate_spans(
    spark, medium_dir, tmp_path
):
    corpus = read_records(medium_dir, "documents")
    shared_passage = generate_text("shared", 120, 999)
    injected_texts = {
        -1: "BUY!! NOW!! " * 200,
        -3: generate_text("copied", 3000),
        -2: generate_text("copied", 3000) + " Indeed.",
        -5: f"{generate_text('a', 80)}\n{shared_passage}",
        -4: f"{generate_text('b', 80)}\n{shared_passage}",
    }
    # The first source is small and has the largest weight, so it is upsampled 2x.
    corpus += [
        {"doc_id": doc_id, "text": text, "source": "a"}
        for doc_id, text in injected_texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(corpus), tmp_path / "documents.parquet")
    copy(Path(medium_dir, "labels.parquet"), tmp_path)

    pieces_df = corpus_pipeline.run(spark, str(tmp_path)).filter("doc_id < 0")
    piece_counts = rows(pieces_df.select("doc_id", "start", "ids"))
    assert set(piece_counts.values()) == {2}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(plans.TOKENIZER_FILE))
    token_buffers = {
        doc_id: b"".join(
            chunk
            for piece_doc_id, _, chunk in sorted(piece_counts)
            if piece_doc_id == doc_id
        )
        for doc_id, _, _ in piece_counts
    }
    decoded_texts = {
        doc_id: tokenizer.decode(np.frombuffer(buffer, "<u4")[:-1].tolist())
        for doc_id, buffer in token_buffers.items()
    }
    assert decoded_texts == {
        -3: injected_texts[-3],
        -5: injected_texts[-5],
        -4: generate_text("b", 80),
    }


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_documents_and_task_retries(
    spark, small_dir, odd_documents, name
):
    result_df = STAGES[name](spark, odd_documents.coalesce(2), small_dir)
    assert name == "packing" or result_df.dtypes == odd_documents.dtypes
    flaky_df = with_conflicting_columns(
        inject_transient_failures(documents(spark, EDGE_CASE_DOCUMENTS).coalesce(2))
    )
    assert (
        rows(result_df) == rows(STAGES[name](spark, flaky_df, small_dir)) != Counter()
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, small_dir, no_documents, name):
    assert STAGES[name](spark, no_documents, small_dir).collect() == []


def test_span_deduplication_updates_n_chars_and_drops_empty_documents(spark, small_dir):
    corpus_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    cleaned = collect_records(
        corpus_pipeline.cut_repeated_text(spark, corpus_df, small_dir)
    )
    assert all(row["n_chars"] == len(row["text"]) > 0 for row in cleaned)
    assert len(cleaned) < len(read_records(small_dir, "documents"))


@pytest.mark.parametrize(
    ("plan", "fold"),
    [
        (plans.quality_scores, plans.QUALITY_TEST_FOLD),
        (plans.toxicity_scores, plans.TOXICITY_TEST_FOLD),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, small_dir, tmp_path, plan, fold
):
    copy(Path(small_dir, "documents.parquet"), tmp_path)
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    labels_df.filter(~in_fold(**fold)).write.parquet(f"{tmp_path}/labels.parquet")
    assert rows(plan(spark, str(tmp_path))) == rows(plan(spark, small_dir))


def test_cli_runs_plan_and_writes_result(spark, small_dir, root, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["packed_pieces", "--data", small_dir, "--result", root])
    assert rows(spark.read.parquet(root)) == rows(plans.packed_pieces(spark, small_dir))

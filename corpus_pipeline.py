"""Preprocess raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All stages except the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from ledgerlake.llm import plans
from ledgerlake.llm.corpus import read_corpus_table
from ledgerlake.llm.packing import assemble_sequences
from ledgerlake.llm.quality import filter_quality_documents
from ledgerlake.llm.repeats import remove_duplicate_spans
from ledgerlake.llm.simhash import drop_near_duplicates
from ledgerlake.session import build_session
from ledgerlake.workspace import ScratchTable


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including those with no words."""
    return filter_quality_documents(
        docs, plans.build_quality_model(docs, sf_dir), plans.DECISION_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs, **plans.SIMHASH_PARAMS)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages. Update ``n_chars`` for modified documents and drop any that become empty."""
    spans_column = "cuts".ljust(max(map(len, docs.columns)) + 1, "_")
    cleaned = remove_duplicate_spans(docs, spans_column=spans_column)
    is_unchanged = size(spans_column) == 0
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
    return cleaned.filter(is_unchanged | (col("text") != "")).drop(spans_column)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mixture. Each document appears zero, one or two times."""
    return plans.build_training_mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and return the packed sequence segments with their ids."""
    return plans.build_training_pieces(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_text),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    stage_table = None
    for name, stage in STAGES:
        previous_table = stage_table
        stage_table = ScratchTable(stage(spark, docs, sf_dir), name)
        docs = stage_table.rows
        if previous_table:
            previous_table.discard()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("result", help="new folder for the padded sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session(), args.data), capacity=plans.SEQUENCE_TOKENS
    ).write.parquet(args.result)

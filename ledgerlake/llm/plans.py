"""Plans that apply the operators to a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) for a
subset of the documents, and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    lower,
    lpad,
    size,
    to_json,
)

from ledgerlake.llm.corpus import read_corpus_table
from ledgerlake.llm.crf import LinearChainCRF
from ledgerlake.llm.host_rules import METRIC_COLUMNS, apply_host_rules
from ledgerlake.llm.mixing import Mixture, assign_cyclic_weights
from ledgerlake.llm.neighbours import VectorIndex
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.quality import score_quality, train_quality_model
from ledgerlake.llm.repeats import remove_duplicate_spans
from ledgerlake.llm.sharding import ShardLayout, text_bytes
from ledgerlake.llm.simhash import find_near_duplicate_groups
from ledgerlake.llm.tokens import resolve_tokenizer_path
from ledgerlake.llm.toxicity import score_toxicity, train_toxicity_model
from ledgerlake.llm.training import in_fold
from ledgerlake.operators.joins import join_on_id
from ledgerlake.workspace import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
SHARD_BYTES = 64 * 2**20
SOURCE_WEIGHTS = (5, 2, 1)
DECISION_THRESHOLD = 0.3
QUALITY_TEST_FOLD = {"folds": 5, "fold": 0}
TOXICITY_TEST_FOLD = {"folds": 4, "fold": 2}
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
QUERY_EVERY, NEIGHBOURS = 20, 20


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(
    scores: DataFrame, held_out: Column, *extra_cols: Column
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols
    )


def build_quality_model(documents: DataFrame, data_dir: str) -> LinearChainCRF:
    """Train the quality model on the labels in ``data_dir``, excluding the test fold."""
    labels = _read_training_labels(
        documents.sparkSession, data_dir, "quality", in_fold(**QUALITY_TEST_FOLD)
    )
    return train_quality_model(documents, labels)


def build_training_mixture(documents: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the corpus word count, weighted by ``SOURCE_WEIGHTS``, at most two epochs per source."""
    return Mixture(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        scale=1.5,
        max_epochs=2,
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences and return the pieces, each with a checksum of its ``ids``."""
    pieces = pack_documents(
        documents,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        capacity=SEQUENCE_TOKENS,
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return build_training_pieces(_documents(spark, data_dir), tokenizer_dir).drop("ids")


def write_document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards under ``output_dir`` and return each written document's size and shard."""
    layout = ShardLayout(_documents(spark, data_dir), SHARD_BYTES)
    written_df = layout.write(output_dir or scratch_path(spark, "shards"))
    return join_on_id(
        written_df.select("doc_id", text_bytes(), "shard_id"),
        layout.manifest(),
        "shard_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mixture, and the shards of its first and last copy."""
    shard_bounds = {
        "first_shard": array_min("shards"),
        "last_shard": array_max("shards"),
    }
    return (
        build_training_mixture(_documents(spark, data_dir))
        .report()
        .withColumns(shard_bounds)
        .drop("shards")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, line count and number of lines predicted to be bad."""
    documents = _documents(spark, data_dir)
    scores = score_quality(documents, build_quality_model(documents, data_dir))
    n_lines = size("line_scores")
    n_bad_lines = size(F.filter("line_scores", lambda score: score < 0.5))
    return _select_predictions(
        scores,
        in_fold(**QUALITY_TEST_FOLD),
        n_lines.alias("n_lines"),
        n_bad_lines.alias("n_bad_lines"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with its significant passages as JSON."""
    documents = _documents(spark, data_dir)
    held_out = in_fold(**TOXICITY_TEST_FOLD)
    model = train_toxicity_model(
        documents, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    passage_cols = size("passages").alias("n_passages"), to_json("passages").alias(
        "passages"
    )
    return _select_predictions(
        score_toxicity(documents, model), held_out, *passage_cols
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and report removed spans' original offsets as JSON."""
    deduplicated_df = remove_duplicate_spans(
        _documents(spark, data_dir).select("doc_id", "text")
    )
    removed_chars = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated_df.select(
        "doc_id",
        "text",
        removed_chars.alias("removed_chars"),
        size("removed").alias("n_removed_spans"),
        to_json("removed").alias("removed_spans"),
    )


def host_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and whether it is kept, using ``source`` as the host."""
    return apply_host_rules(_documents(spark, data_dir), col("source")).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "failed_rules",
        "host",
        "host_failure_rate",
        "host_blocked"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_documents(spark, data_dir), **SIMHASH_PARAMS)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))

"""Support note topic classification using naive Bayes over unigrams and bigrams, trained on manual labels."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, lower, regexp_extract_all

# Feature hashing bounds the model size regardless of vocabulary size.
NUM_FEATURES = 1 << 16
SMOOTHING = 0.05
# Each category has one weight per feature, so this limit caps the model at about 130 MB.
MAX_CATEGORIES = 256
# Match runs of letters in any script. Digits are excluded because invoice numbers do not predict the topic.
WORD_PATTERN = r"[\p{L}\p{M}]+"


def _with_features(notes: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower(coalesce("body", lit(""))), lit(WORD_PATTERN), 0)
    with_bigrams = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(
        notes.withColumn("_words", words)
    )
    # Use binary term frequencies so quoted threads and repeated lines do not dominate.
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("_terms", concat("_words", "_pairs"))
    )


def classify_notes(notes: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to ``notes`` based on their body; null if there are no labelled examples.

    ``examples`` are training notes labelled with a ``category``.
    """
    examples = examples.filter(col("category").isNotNull())
    categories = sorted(
        row[0]
        for row in examples.select("category")
        .distinct()
        .limit(MAX_CATEGORIES + 1)
        .collect()
    )
    if len(categories) > MAX_CATEGORIES:
        raise ValueError(
            f"the notes have more than {MAX_CATEGORIES} categories; merge or unset the rare ones"
        )
    if len(categories) < 2:
        return notes.withColumn(
            "predicted_category", lit(next(iter(categories), None)).cast("string")
        )

    indexer = StringIndexerModel.from_labels(
        categories, inputCol="category", outputCol="label"
    )
    estimator = NaiveBayes(smoothing=SMOOTHING, probabilityCol="", rawPredictionCol="")
    model = estimator.fit(indexer.transform(_with_features(examples)))
    category = lit(categories)[col("prediction").cast("int")]
    return model.transform(_with_features(notes)).select(
        *notes.columns, category.alias("predicted_category")
    )

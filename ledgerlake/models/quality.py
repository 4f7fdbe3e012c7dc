"""Model evaluation metrics on held-out labels. Each function returns a single-row DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from ledgerlake.operators.running import with_running_aggregates, sum_before
from ledgerlake.workspace import materialize


def evaluate_ranking(
    predictions: DataFrame, score_column: str, label_column: str
) -> DataFrame:
    """Return the positive and negative label counts and the exact area under the ROC curve (AUC).

    AUC is the probability that a positive example scores higher than a negative one, with ties counting as half.
    """
    is_positive = col(label_column)
    counts_by_score = (
        predictions.filter(is_positive.isNotNull())
        .groupBy(col(score_column).alias("level"))
        .agg(
            count_if(is_positive).alias("trues"), count_if(~is_positive).alias("falses")
        )
    )
    ranked = with_running_aggregates(
        materialize(counts_by_score, "score-levels"),
        [],
        ["level"],
        {"below": sum_before(col("falses"))},
    )
    u_statistic = F.sum(col("trues") * (col("below") + col("falses") / 2))
    positives, negatives = (
        coalesce(F.sum(name), lit(0)) for name in ("trues", "falses")
    )
    return ranked.agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(try_divide(u_statistic, positives), negatives).alias(
            "area_under_roc"
        ),
    )


def evaluate_classification(
    predictions: DataFrame, prediction_column: str, label_column: str
) -> DataFrame:
    """Return the number of labelled rows and the prediction accuracy on those rows."""
    is_correct = col(prediction_column).eqNullSafe(col(label_column))
    return predictions.filter(col(label_column).isNotNull()).agg(
        count("*").alias("labelled"),
        try_divide(count_if(is_correct), count("*")).alias("accuracy"),
    )

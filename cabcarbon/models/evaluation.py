"""Evaluation metrics for model predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Round scores in [0, 1] to this many decimals to limit the number of distinct values to sort.
SCORE_DECIMALS = 4


def absolute_errors(
    holdout: DataFrame, label_column: str, prediction_column: str, baseline_column: str
) -> DataFrame:
    """Compute the mean and median absolute error of the model and the baseline for each fleet."""
    error_aggs = []
    for prefix, column in [("model", prediction_column), ("baseline", baseline_column)]:
        error = F.abs(F.col(column) - F.col(label_column))
        error_aggs.append(F.avg(error).alias(f"{prefix}_mean_error"))
        error_aggs.append(
            F.percentile_approx(error, 0.5).alias(f"{prefix}_median_error")
        )
    return holdout.groupBy("fleet").agg(
        F.count(label_column).alias("held_out"), *error_aggs
    )


def compute_auc(holdout: DataFrame, label_column: str, score_column: str) -> DataFrame:
    """Compute the ROC ``auc`` for each fleet, counting tied positive-negative pairs as half."""
    score_window = Window.partitionBy("fleet").orderBy("level")
    negatives_below = F.sum("negatives").over(score_window) - F.col("negatives") / 2
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        holdout.groupBy("fleet", F.round(score_column, SCORE_DECIMALS).alias("level"))
        .agg(
            F.count_if(label_column).alias("positives"),
            F.count_if(~F.col(label_column)).alias("negatives"),
        )
        .withColumn("wins", F.col("positives") * negatives_below)
        .groupBy("fleet")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.try_divide(F.sum("wins"), num_pairs).alias("auc"),
        )
    )

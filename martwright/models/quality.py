"""Evaluate predictions against actual outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from martwright.functions.arithmetic import safe_divide
from martwright.operators.ordered import with_running_sums, with_range_bucket
from martwright.sources.lake import Lake


def evaluate_classifier(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row of ROC AUC and calibration metrics for ``probability``.

    ``label_col`` must be boolean. Tied probabilities get half credit in the AUC.
    """
    order_by = ["probability"]
    score_counts = predictions.groupBy(*order_by).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
        F.sum("probability").alias("expected"),
    )
    score_counts = with_running_sums(
        with_range_bucket(score_counts, [], order_by),
        [],
        order_by,
        reached=col("negatives"),
    )
    negatives_below = col("reached") - col("negatives") / 2
    positives = F.sum("positives").cast("double")
    negatives = F.sum("negatives")
    return score_counts.withColumn("wins", negatives_below * col("positives")).agg(
        (positives + negatives).alias("rows"),
        safe_divide(F.sum("wins"), positives * negatives).alias("area_under_roc"),
        safe_divide(F.sum("expected"), positives + negatives).alias("mean_probability"),
        safe_divide(positives, positives + negatives).alias("actual_share"),
    )


def write_quality_metrics(lake: Lake, model_name: str, metrics: DataFrame) -> None:
    """Store a single row of figures as ``model_quality.<model>``, one ``metric`` per row."""
    numeric_metrics = metrics.select(
        *[col(name).cast("double") for name in metrics.columns]
    )
    report = numeric_metrics.unpivot([], metrics.columns, "metric", "value")
    lake.table(f"model_quality.{model_name}").replace(report)

"""Error analysis: group predictions by outcome and profile each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    lit,
    min_by,
    nanvl,
    struct,
    when,
)

from riskloom.functions.names import quoted
from riskloom.operators.quantiles import exact_quantiles
from riskloom.settings import LABEL, ROW_ID


def with_prediction(scores: DataFrame, threshold: float | Column) -> DataFrame:
    """Add ``predicted``: 1 where ``score`` is at or above the threshold, else 0."""
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def extreme_cases(
    predictions: DataFrame,
    by: Sequence[str] = (),
    strength: str = "score",
    row_id: str = ROW_ID,
) -> DataFrame:
    """Return the most confident prediction per group and observed ``outcome``, breaking ties by smallest id.

    Selects the row with the highest ``strength`` for true and false positives, and the row with the
    lowest for true and false negatives.
    """
    is_flagged = col("predicted") == 1
    outcome_prefix = when(col("predicted") == col(LABEL), "true_").otherwise("false_")
    outcome = concat(outcome_prefix, when(is_flagged, "positive").otherwise("negative"))
    sort_key = when(is_flagged, -col(strength)).otherwise(col(strength))
    return (
        predictions.dropna(subset=[LABEL, strength])
        .groupBy(*by, outcome.alias("outcome"))
        .agg(
            min_by(
                struct(*map(quoted, predictions.columns)), struct(sort_key, row_id)
            ).alias("_case")
        )
        .select("_case.*", "outcome")
    )


def amount_profile(
    predictions: DataFrame, by: Sequence[str] = (), amount_col: str = "amount"
) -> DataFrame:
    """Compute the count, exact median and mean of amounts for caught frauds, missed frauds and legitimate rows."""
    outcome = (
        when(col(LABEL) != 1, "legitimate")
        .when(col("predicted") == 1, "caught")
        .otherwise("missed")
    )
    amounts = predictions.dropna(subset=[LABEL, "score"]).select(
        *by, outcome.alias("outcome"), nanvl(amount_col, lit(None)).alias("value")
    )
    profile = exact_quantiles(
        amounts,
        [*by, "outcome"],
        {"median_amount": 0.5},
        count("value").alias("n_amounts"),
        avg("value").alias("mean_amount"),
    )
    return profile.select(*by, "outcome", "n_amounts", "median_amount", "mean_amount")

"""Logistic regression on per-contact features, trained and scored in Spark."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# L2 penalty from a Gaussian prior on each standardised weight; divided by the training row count.
PRIOR_STRENGTH = 10.0


def fit_probability(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model to a boolean label and return the predicted probability as a column expression.

    Single-class training data cannot be used for ranking, so it yields the Laplace-smoothed
    positive rate as a constant.
    """
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))

    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(
        regParam=PRIOR_STRENGTH / row_count, maxIter=50, tol=1e-5
    ).fit(
        assembled_df.select("features", F.col(label_col).cast("double").alias("label"))
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    log_odds = sum(terms, F.lit(model.intercept))
    # Training sums in a non-deterministic order; the floating-point noise is far below 6 decimals.
    return F.round(1 / (1 + F.exp(-log_odds)), 6)

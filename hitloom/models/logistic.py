"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, exp, lit, stddev_pop, struct

from hitloom.session import persisted


def fit_logistic_regression(
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    reg_param: float = 0.05,
) -> Column:
    """Fit a boolean ``label_col`` on non-null ``feature_cols`` and return the predicted probability expression.

    Features are standardised so the L2 penalty ``reg_param`` applies equally to each. Iteratively
    reweighted least squares needs only a few passes over the data. Returns a constant 0.5 if the
    training data has only one class or all features are constant.
    """
    target = col(label_col).cast("double")
    with persisted(train_df.select(target.alias("label"), *feature_cols)) as cached_df:
        moments = cached_df.agg(
            *(
                struct(avg(name), stddev_pop(name)).alias(name)
                for name in cached_df.columns
            )
        )
        nonconstant_stats = {
            name: (mean, stddev)
            for name, (mean, stddev) in moments.first().asDict().items()
            if stddev
        }
        if nonconstant_stats.pop("label", None) is None or not nonconstant_stats:
            return lit(0.5)
        scaled = {
            name: (col(name) - mean) / stddev
            for name, (mean, stddev) in nonconstant_stats.items()
        }
        vectors = VectorAssembler(
            inputCols=list(scaled), outputCol="features"
        ).transform(cached_df.withColumns(scaled))
        model = GeneralizedLinearRegression(
            family="binomial", regParam=reg_param, tol=1e-3
        ).fit(vectors)

    terms = (
        value * float(weight)
        for value, weight in zip(scaled.values(), model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))

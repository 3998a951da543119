"""Linear regression on low-cardinality features."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, expr, lit

from meterlake.session import materialize

# A small L2 penalty makes the solution unique and shrinks rare levels towards the mean.
RIDGE = 1e-4


class Factor(NamedTuple):
    """A categorical feature whose ``level`` is an integer from 0 to ``levels`` - 1."""

    level: Column
    levels: int


def fit_linear(
    df: DataFrame,
    target: Column,
    factors: Sequence[Factor],
    numeric_features: Sequence[Column] = (),
    untrained: float = 0.0,
) -> Column:
    """Regress ``target`` on one-hot encoded factors and numeric features.

    Rows with identical features are first aggregated into one weighted row. This gives the same
    least-squares fit while keeping the solver's cost independent of the row count. The model is
    returned as a column expression, so prediction needs no join or UDF. For empty input, the
    prediction is the constant ``untrained``.
    """
    level_cols = [factor.level.alias(f"level_{i}") for i, factor in enumerate(factors)]
    numeric_cols = [
        feature.cast("double").alias(f"number_{i}")
        for i, feature in enumerate(numeric_features)
    ]
    training_df = materialize(
        df.groupBy(*level_cols, *numeric_cols).agg(
            avg(target).alias("label"), count("*").alias("n")
        )
    )
    if training_df.isEmpty():
        return lit(untrained)

    feature_exprs = [
        f"transform(sequence(0, {factor.levels - 1}), level -> DOUBLE(level = level_{i}))"
        for i, factor in enumerate(factors)
    ]
    feature_exprs += [f"array(number_{i})" for i in range(len(numeric_features))]
    features = array_to_vector(expr(f"concat({', '.join(feature_exprs)})"))
    estimator = LinearRegression(
        weightCol="n", solver="normal", regParam=RIDGE, standardization=False
    )
    model = estimator.fit(training_df.withColumn("features", features))

    coefficients = iter(model.coefficients.toArray().tolist())
    prediction = lit(model.intercept)
    for factor in factors:
        effects = ", ".join(f"{next(coefficients)!r}D" for _ in range(factor.levels))
        prediction += expr(f"array({effects})")[factor.level]
    for feature in numeric_features:
        prediction += feature * next(coefficients)
    return prediction

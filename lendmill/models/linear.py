"""Linear and logistic regression over feature column expressions.

Both fall back to a constant prediction when there is no usable training data, so a new site with
little history still gets a score for every row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log1p

from lendmill.session import checkpoint_with_metrics

NUM_HASH_BUCKETS = 512
RIDGE = 1e-3
MIN_WEIGHT = 1e-200


def clip(value: Column | str, lower: float, upper: float) -> Column:
    """Clip ``value`` to the given bounds. Null becomes ``lower`` and NaN becomes ``upper``."""
    return least(greatest(value, lit(lower)), lit(upper))


def safe_log1p(amount: Column | str) -> Column:
    """Return ln(1 + amount), treating null and negative amounts as 0. The result is always finite."""
    return log1p(clip(amount, 0.0, 1e300))


def decay_weight(age: Column, half_life: float) -> Column:
    """Return a weight that is 1 at age 0 and halves every ``half_life``, floored at ``MIN_WEIGHT``."""
    return greatest(F.pow(0.5, age / half_life), lit(MIN_WEIGHT))


@dataclass(frozen=True)
class FeatureSpec:
    """A model's numeric (``numbers``) and categorical (``levels``) features.

    Numeric features must be finite and non-null. Categorical features are hashed into a fixed
    number of buckets, so no vocabulary is needed and unseen categories do not raise an error.
    """

    numbers: Sequence[Column]
    levels: Sequence[Column] = ()

    def added_to(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the features assembled into a ``features`` vector column."""
        numeric = {
            f"_number_{i}": value.cast("double") for i, value in enumerate(self.numbers)
        }
        categorical = {
            f"_level_{i}": value.cast("string") for i, value in enumerate(self.levels)
        }
        features_df = df.withColumns(numeric | categorical)
        input_cols = list(numeric)
        if categorical:
            hasher = FeatureHasher(
                numFeatures=NUM_HASH_BUCKETS,
                inputCols=list(categorical),
                outputCol="_levels",
            )
            features_df = hasher.transform(features_df)
            input_cols = [*input_cols, "_levels"]
        assembled = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(features_df)
        return assembled.select(*df.columns, "features")


def with_ridge_prediction(
    df: DataFrame,
    output_col: str,
    feature_spec: FeatureSpec,
    train_df: DataFrame,
    label: Column,
) -> DataFrame:
    """Fit a ridge regression on ``train_df`` in one pass and add its ``label`` prediction to ``df``."""
    if train_df.isEmpty():
        return df.withColumn(output_col, lit(0.0))
    examples = feature_spec.added_to(train_df).select("features", label.alias("label"))
    model = LinearRegression(
        solver="normal", regParam=RIDGE, predictionCol=output_col
    ).fit(examples)
    return model.transform(feature_spec.added_to(df)).drop("features")


def with_logistic_probability(
    df: DataFrame,
    output_col: str,
    feature_cols: Sequence[Column],
    train_df: DataFrame,
    label: Column,
    weight: Column | float = 1.0,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the probability of ``label`` to ``df``.

    Identical examples are aggregated and their ``weight`` summed. With low-cardinality
    ``feature_cols``, the cost of an optimiser iteration is then independent of the training set size.
    """
    named_features = {f"x{i}": value for i, value in enumerate(feature_cols)}
    aggregated = (
        train_df.withColumns(named_features | {"label": label.cast("double")})
        .groupBy(*named_features, "label")
        .agg(F.sum(lit(weight)).alias("weight"))
    )
    examples, metrics = checkpoint_with_metrics(
        FeatureSpec([col(x) for x in named_features]).added_to(aggregated),
        share="coalesce(avg(label), 0)",
    )
    if metrics["share"] in (0.0, 1.0):
        return df.withColumn(output_col, lit(metrics["share"]))
    estimator = LogisticRegression(
        weightCol="weight", regParam=RIDGE / 10, maxIter=40, tol=1e-4
    )
    model = estimator.fit(examples)
    terms = (
        x.cast("double") * float(coef)
        for x, coef in zip(feature_cols, model.coefficients)
    )
    return df.withColumn(output_col, 1 / (1 + exp(-sum(terms, lit(model.intercept)))))

"""Cluster customers with similar finances into marketing segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    lit,
    stddev_pop,
    zeroifnull,
)

from lendmill.models.linear import clip, safe_log1p
from lendmill.plans.cleaning import MAX_HEALTH_SCORE, fill_defaults
from lendmill.plans.snapshots import get_latest_snapshots
from lendmill.session import checkpoint, checkpoint_with_metrics

FINANCIAL_COLUMNS = ("monthly_salary", "health_score", "current_debt")
CELLS_PER_STDDEV = 20
NUM_INITIALIZATIONS = 2


def customer_segments(delivered: DataFrame, segments: int = 5) -> DataFrame:
    """Cluster customers by standardised log salary, health score and log debt.

    K-means is fitted on the weighted cells of a fine grid rather than on individual customers, so
    the cost of an iteration is bounded by the grid size, not the number of customers. The
    lowest-cost model from several initialisations is used.
    """
    customers = checkpoint(
        fill_defaults(get_latest_snapshots(delivered, FINANCIAL_COLUMNS)).drop("date")
    )
    feature_cols = [
        safe_log1p("monthly_salary"),
        clip("health_score", 0, MAX_HEALTH_SCORE),
        safe_log1p("current_debt"),
    ]
    means, stddevs = customers.select(
        array(*map(avg, feature_cols)),
        array(*[zeroifnull(stddev_pop(x)) for x in feature_cols]),
    ).first()
    scaled_cols = [
        (x - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for x, mean, stddev in zip(feature_cols, means, stddevs)
    ]

    cells, metrics = checkpoint_with_metrics(
        customers.groupBy(array(*[floor(x * CELLS_PER_STDDEV) for x in scaled_cols]))
        .agg(array(*map(avg, scaled_cols)).alias("centre"), count("*").alias("weight"))
        .select(array_to_vector(col("centre")).alias("features"), "weight"),
        cells="count(*)",
    )
    if metrics["cells"] < 2:
        return customers.withColumn("segment", lit(0))
    kmeans = KMeans(
        k=segments, weightCol="weight", predictionCol="segment", maxIter=50, tol=0.01
    )
    models = [kmeans.setSeed(seed).fit(cells) for seed in range(NUM_INITIALIZATIONS)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    features_df = customers.withColumn("features", array_to_vector(array(*scaled_cols)))
    return best_model.transform(features_df).drop("features")

"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_diff, lit

from dishledger.files import materialize_with_aggregate
from dishledger.functions import times

FEATURES = ("recency_days", "orders", "spent")


def segment_customers(
    orders_with_values: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on their log-transformed, standardised RFM features."""
    per_customer = orders_with_values.groupBy("user_id").agg(
        F.expr(f"max({times.day_of('order_ts')}) AS last_day"),
        count("*").alias("orders"),
        F.expr("CAST(coalesce(sum(order_value), 0) AS decimal(29,5)) AS spent"),
    )
    customers, as_of_date = materialize_with_aggregate(per_customer, "max(last_day)")
    profiles = customers.withColumn(
        "recency_days", date_diff(lit(as_of_date), "last_day")
    ).select("user_id", *FEATURES)

    log_exprs = [f"log1p({name})" for name in FEATURES]
    feature_stats = profiles.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    standardised = [
        f"({expr} - {mean!r}D) / {stddev!r}D"
        for expr, (mean, stddev) in zip(log_exprs, feature_stats)
        if stddev
    ]
    if not standardised:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(standardised)})"))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")

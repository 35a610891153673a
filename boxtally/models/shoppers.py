"""Segment US shop customers by recency, frequency and monetary value (RFM)."""

from datetime import date, datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from boxtally.folders import materialize, resolve_output_folder
from boxtally.functions.clock import on_date
from boxtally.functions.periods import DateRange
from boxtally.operators.calendar import filter_by_business_days
from boxtally.reports.orders import dated_orders
from boxtally.rules import DEFAULT_AS_OF
from boxtally.sinks.tables import publish
from boxtally.sources.shop import Shop

RFM_COLUMNS = ("recency_days", "order_count", "spend")

# Resolution of the grid used to fit centroids, in cells per standard deviation.
GRID_CELLS = 20


def compute_rfm_features(orders: DataFrame, end_date: date) -> DataFrame:
    """Compute recency, order count and spend per customer, up to and including ``end_date``."""
    return (
        filter_by_business_days(
            orders.filter("customer_id IS NOT NULL"), DateRange(last=end_date)
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(on_date(end_date), F.max("business_day")).alias("recency_days"),
            F.count("*").alias("order_count"),
            F.sum("revenue").cast("decimal(22,4)").alias("spend"),
        )
    )


def cluster_customers(rfm_df: DataFrame, clusters: int, seed: int = 1) -> DataFrame:
    """Add each customer's ``point`` (standardised log RFM features) and k-means ``cluster_id``.

    K-means is fitted on weighted grid cell means, so iteration cost does not grow with the customer count. Each
    customer is then assigned using their exact point. ``rfm_df`` is read several times and should be materialized.
    """
    log_features = [F.log1p(F.col(column).cast("double")) for column in RFM_COLUMNS]
    moments = rfm_df.agg(
        *[
            F.array(F.avg(x), F.when(F.min(x) < F.max(x), F.stddev_pop(x)))
            for x in log_features
        ]
    ).first()
    z_scores = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, moments, strict=True)
    ]
    points = rfm_df.withColumn("point", F.array(*z_scores))
    if not any(stddev for _, stddev in moments):
        return points.withColumn("cluster_id", F.lit(0))

    cells = rfm_df.groupBy(
        *[
            F.floor(z_score * GRID_CELLS).alias(f"cell_{i}")
            for i, z_score in enumerate(z_scores)
        ]
    ).agg(
        F.array(*map(F.avg, z_scores)).alias("point"), F.count("*").alias("customers")
    )
    features = {"features": array_to_vector(F.col("point"))}
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=clusters,
        seed=seed,
        solver="row",
        maxIter=100,
        tol=2e-3,
        weightCol="customers",
        predictionCol="cluster_id",
    )
    model = kmeans.fit(materialize(cells).withColumns(features))
    return model.transform(points.withColumns(features)).drop("features")


def shopper_segments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    clusters: int = 5,
) -> DataFrame:
    """Return each customer's RFM features and ``cluster_id``, and write centroids and sizes to ``shopper_clusters``."""
    rfm_df = materialize(
        compute_rfm_features(dated_orders(Shop(spark, source_dir)), as_of.date())
    )
    clustered = cluster_customers(rfm_df, clusters)
    centroids = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("customers"),
        F.array(*[F.avg(F.col("point")[i]) for i in range(len(RFM_COLUMNS))]).alias(
            "centre"
        ),
        *[
            F.avg(column).cast("double").alias(f"mean_{column}")
            for column in RFM_COLUMNS
        ],
    )
    publish(centroids, f"{resolve_output_folder(spark, output_dir)}/shopper_clusters")
    return clustered.drop("point")

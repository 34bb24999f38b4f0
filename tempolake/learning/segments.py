"""Listener segmentation by listening behavior."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, hour, lit, log, to_date, weekday

from tempolake.functions.listening import is_skip
from tempolake.parallel import parallel_map
from tempolake.scratch import materialize

EVENING_HOUR = 18
SATURDAY = 5
# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)

_FEATURES = ["log_streams", "skip_share", "weekend_share", "evening_share"]


def build_listening_features(plays: DataFrame) -> DataFrame:
    """Compute each listener's play count and shares of skipped, weekend and evening plays."""
    conditions = {
        "skip_share": is_skip(col("listen_duration")),
        "weekend_share": weekday(to_date("stream_timestamp")) >= SATURDAY,
        "evening_share": hour("stream_timestamp") >= EVENING_HOUR,
    }
    shares = [
        (count_if(cond) / count("*")).alias(name) for name, cond in conditions.items()
    ]
    plays_by_user = plays.filter(col("user_id").isNotNull()).groupBy("user_id")
    return plays_by_user.agg(count("*").alias("total_streams"), *shares)


def assign_segments(features: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a `segment` column using k-means on standardized features, with log-scaled play counts."""
    features = materialize(features)
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="raw")
    assembled_df = assembler.transform(
        features.withColumn("log_streams", log("total_streams"))
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)

    def fit_kmeans(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_segments, seed=seed, tol=0.01, maxIter=50, predictionCol="segment"
        )
        return estimator.fit(scaled_df)

    best_model = min(
        parallel_map(features.sparkSession, fit_kmeans, SEEDS),
        key=lambda m: m.summary.trainingCost,
    )
    return best_model.transform(scaled_df).select(*features.columns, "segment")

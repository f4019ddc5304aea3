"""Segment referrers by referral volume, success rate and source mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.operators.frames import alias_columns
from vouchline.plans.models.predictions import mark_successes
from vouchline.schema import LEAD, REFERRALS, STATUSES
from vouchline.session import run_concurrently
from vouchline.sources.exports import Tables, read_tables
from vouchline.sources.scratch import ScratchTable

NUM_SEGMENTS = 5

_FEATURES = ("ln(referrals)", "success_share", "lead_share")
# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_NUM_INITIALISATIONS = 3
_POINTS_PER_TASK = 100_000


def build_referrer_features(tables: Tables) -> DataFrame:
    """Compute each referrer's referral count, success rate and share of lead referrals."""
    return (
        mark_successes(tables)
        .filter("referrer_id IS NOT NULL")
        .groupBy("referrer_id", "referral_id")
        .agg(
            *alias_columns(
                succeeded="bool_or(succeeded)",
                lead=f"bool_or(referral_source = '{LEAD}')",
            )
        )
        .groupBy("referrer_id")
        .agg(
            *alias_columns(
                referrals="count(*)",
                success_share="count_if(succeeded) / count(*)",
                lead_share="count_if(lead) / count(*)",
            )
        )
    )


def assign_segments(
    referrers: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add a ``segment`` using k-means on the standardised features, numbered from 1 by ascending volume.

    Many referrers have identical features, so each distinct feature vector is clustered once,
    weighted by its referrer count.
    """
    scratch_table = ScratchTable(referrers)
    if not scratch_table.count:
        return scratch_table.rows.withColumn("segment", F.lit(1))
    features_df = scratch_table.rows.withColumn(
        "features", _standardise_features(scratch_table.rows)
    )
    centres = _find_centres(features_df.groupBy("features").count(), num_segments)
    distances = F.array(*(_squared_distance(centre) for centre in centres))
    segment = F.array_position(distances, F.array_min(distances)).cast("int")
    return features_df.withColumn("segment", segment).drop("features")


def _standardise_features(referrers: DataFrame) -> Column:
    """Scale the features to zero mean and unit variance, rounding the statistics for reproducibility."""
    stats_exprs = (
        f"struct(round(avg({feature}), 9), round(stddev_pop({feature}), 9))"
        for feature in _FEATURES
    )
    return F.array(
        *(
            (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(
                _FEATURES, referrers.selectExpr(*stats_exprs).first()
            )
        )
    )


def _find_centres(points: DataFrame, num_segments: int) -> list[list[float]]:
    scratch_table = ScratchTable(points)
    # Initial centres are sampled by row position, so partitioning and order must not depend on the input layout.
    num_partitions = 1 + scratch_table.count // _POINTS_PER_TASK
    partitioned_df = scratch_table.rows.repartition(
        num_partitions, "features"
    ).sortWithinPartitions("features")
    vectors = partitioned_df.withColumn("features", array_to_vector(F.col("features")))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than segments.
        return KMeans(
            k=num_segments, weightCol="count", seed=seed, tol=0.01, solver="row"
        ).fit(vectors)

    models = run_concurrently(points.sparkSession, fit, range(_NUM_INITIALISATIONS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def _squared_distance(centre: list[float]) -> Column:
    terms = (
        f"pow(features[{axis}] - double({value!r}), 2)"
        for axis, value in enumerate(centre)
    )
    return F.expr(" + ".join(terms))


def referrer_segments(
    spark: SparkSession, data_dir: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster referrers into segments (five by default) by volume, success rate and source mix."""
    referrers = build_referrer_features(
        read_tables(spark, data_dir, REFERRALS, STATUSES)
    )
    return assign_segments(referrers, num_segments)

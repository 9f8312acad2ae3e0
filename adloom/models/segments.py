"""Audience segmentation using k-means on each viewer's device mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.errors import DataCheckFailed
from adloom.session import checkpoint, run_concurrently
from adloom.sources.columns import DEVICE_TYPES

DEVICE_SHARE_COLUMNS = tuple(f"{device}_share" for device in DEVICE_TYPES)


def compute_device_mix(viewers: DataFrame, exposures: DataFrame) -> DataFrame:
    """Return each viewer's share of exposures per device type, ignoring unrecognised types."""
    device = F.col("device_type")
    shares = (F.count_if(device == name) / F.count("*") for name in DEVICE_TYPES)
    return (
        exposures.filter(device.isin(*DEVICE_TYPES))
        .select("exposure_id", "viewer_id", device)
        .distinct()
        .groupBy("viewer_id")
        .agg(
            *(
                share.alias(name)
                for share, name in zip(shares, DEVICE_SHARE_COLUMNS, strict=True)
            )
        )
        .join(viewers, "viewer_id", "left_semi")
    )


def with_segments(
    device_mix: DataFrame,
    num_segments: int = 4,
    num_runs: int = 4,
    max_passes: int = 200,
) -> DataFrame:
    """Add each viewer's ``segment``, using the lowest-cost of several seeded MLlib k-means runs.

    Viewers with the same device mix are aggregated into one weighted point. A run is valid only
    if it converged with ``num_segments`` non-empty clusters (capped at the number of distinct
    points). Raises ``DataCheckFailed`` if no run is valid. Segments are numbered in order of
    their dominant device, so segment ids are stable across runs.
    """
    device_mix = checkpoint(device_mix)
    features = array_to_vector(F.array(*DEVICE_SHARE_COLUMNS))
    points = checkpoint(
        device_mix.groupBy(*DEVICE_SHARE_COLUMNS).count().orderBy(*DEVICE_SHARE_COLUMNS)
    )
    k = points.limit(num_segments).count()
    if k < 2:
        return device_mix.withColumn("segment", F.lit(0))

    def fit(seed: int) -> KMeansModel:
        params = {
            "initSteps": 5,
            "maxIter": max_passes,
            "weightCol": "count",
            "seed": seed,
        }
        return KMeans(k=k, **params).fit(points.withColumn("features", features))

    def is_valid(model: KMeansModel) -> bool:
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return model.summary.numIter < max_passes and num_nonempty == k

    models = list(
        filter(
            is_valid, run_concurrently(device_mix.sparkSession, fit, range(num_runs))
        )
    )
    if not models:
        raise DataCheckFailed(
            f"k-means found no {k} stable segments in {max_passes} passes"
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    sort_keys = [
        (centroid.argmax(), *-centroid) for centroid in best_model.clusterCenters()
    ]
    segment_ids = F.lit([sorted(sort_keys).index(sort_key) for sort_key in sort_keys])
    labelled = best_model.transform(device_mix.withColumn("features", features))
    return labelled.select(
        *device_mix.columns, F.get(segment_ids, "prediction").alias("segment")
    )

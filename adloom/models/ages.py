"""Estimate a viewer's age from the titles they watch, the ads they see and their devices.

Each title, campaign and device is target-encoded as its viewers' age offset from the global mean.
A viewer's three features are their mean scores by title, campaign and device, which feed a linear
regression. The encoding is leave-one-out: a viewer's own age is excluded from their scores, so
the training features match those available for viewers of unknown age.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.operators.shards import ShardPlan
from adloom.session import prepare_join_lookup, broadcast_if_small, checkpoint
from adloom.sources.columns import AGE_RANGE

# Smoothing pseudo-counts: shrink scores towards zero by adding average viewers or exposures.
_PRIOR_VIEWERS = 5
_PRIOR_EXPOSURES = 2
_BEHAVIOUR_COLUMNS = ("title", "campaign_id", "device_type")


def estimate_ages(
    viewers: DataFrame, exposures: DataFrame, ads: DataFrame
) -> DataFrame:
    """Return every viewer with a ``split`` and an ``estimated_age``, fitted only on ``train``.

    Viewers with a null or out-of-range age are ``missing``. Of the rest, those whose id ends in
    0 or 5 are held out as ``test``, so accuracy can be evaluated from the output.
    """
    min_age, max_age = AGE_RANGE
    is_holdout = F.right("viewer_id", F.lit(1)).isin("0", "5")
    split = F.when(
        F.col("age").between(min_age, max_age),
        F.when(is_holdout, "test").otherwise("train"),
    ).otherwise("missing")
    labelled_viewers = viewers.select(
        "viewer_id", "age", split.alias("split")
    ).withColumn("label", F.when(F.col("split") == "train", F.col("age")))
    mean_age = labelled_viewers.agg(F.avg("label")).first()[0]
    if mean_age is None:
        predictions = labelled_viewers.withColumn(
            "prediction", F.lit((min_age + max_age) / 2)
        )
    else:
        scores = _compute_behaviour_scores(
            labelled_viewers.select("viewer_id", "label"), exposures, ads, mean_age
        )
        features_df = checkpoint(
            labelled_viewers.join(scores, "viewer_id", "left")
        ).withColumn(
            "features", array_to_vector(F.array(*map(F.zeroifnull, _BEHAVIOUR_COLUMNS)))
        )
        regression = LinearRegression(solver="normal", regParam=0.01)
        predictions = regression.fit(
            features_df.filter(F.col("label").isNotNull())
        ).transform(features_df)
    estimated_age = F.least(
        F.greatest(F.round("prediction", 4), F.lit(min_age)), F.lit(max_age)
    )
    return predictions.select(
        "viewer_id", "age", "split", estimated_age.alias("estimated_age")
    )


def _compute_behaviour_scores(
    labels: DataFrame, exposures: DataFrame, ads: DataFrame, mean_age: float
) -> DataFrame:
    """Return one row per viewer with a target-encoded score for each behaviour column."""
    # Hash the categorical values to avoid shuffling long titles.
    hashed_cols = [F.xxhash64(name).alias(name) for name in _BEHAVIOUR_COLUMNS]
    hashed_exposures = (
        exposures.join(broadcast_if_small(ads), "ad_id", "left")
        .withColumn("title", F.trim("content"))
        .select("exposure_id", "viewer_id", *hashed_cols)
    )

    def count_exposures(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .select(
                "viewer_id",
                F.posexplode(F.array(*_BEHAVIOUR_COLUMNS)).alias("kind", "habit"),
            )
            .groupBy("viewer_id", "kind", "habit")
            .agg(F.count("*").alias("exposures"))
        )

    exposure_counts = ShardPlan.of(exposures, "viewer_id").summarise(
        hashed_exposures, count_exposures
    )
    labelled_counts = checkpoint(exposure_counts.join(labels, "viewer_id"))
    category_stats = prepare_join_lookup(
        labelled_counts.groupBy("kind", "habit").agg(
            F.sum(F.zeroifnull("label")).alias("years"),
            F.count("label").alias("viewers"),
        )
    )
    n_other_viewers = F.col("viewers") - F.col("label").isNotNull().cast("int")
    score = (F.col("years") - F.zeroifnull("label") - n_other_viewers * mean_age) / (
        n_other_viewers + _PRIOR_VIEWERS
    )
    weights = (
        F.when(F.col("kind") == kind, F.col("exposures"))
        for kind in range(len(_BEHAVIOUR_COLUMNS))
    )
    mean_scores = (
        F.sum(score * weight) / (F.sum(weight) + _PRIOR_EXPOSURES) for weight in weights
    )
    return (
        labelled_counts.join(category_stats, ["kind", "habit"])
        .groupBy("viewer_id")
        .agg(
            *(
                column.alias(name)
                for column, name in zip(mean_scores, _BEHAVIOUR_COLUMNS, strict=True)
            )
        )
    )

"""Estimate each ad format's effect on conversion odds using logistic regression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.operators.star import StarSchema
from adloom.session import checkpoint
from adloom.sources.columns import AD_FORMATS


def build_daily_examples(star: StarSchema, conversions: DataFrame) -> DataFrame:
    """Build weighted training examples from viewer-days with at least one exposure.

    ``shown`` holds the day's exposures per format, and ``label`` is 1 for a conversion on that
    day or the next. Identical examples are aggregated into an ``examples`` count, so each training
    iteration reads a small table instead of the exposures.
    """
    day = F.col("timestamp").cast("date").alias("day")
    format_counts = F.array(
        *(F.count_if(F.col("ad_format") == name) for name in AD_FORMATS)
    )
    viewer_days = (
        star.placed_once(day, "ad_format")
        .filter(F.col("day").isNotNull())
        .groupBy("viewer_id", "day")
        .agg(format_counts.alias("shown"))
    )
    positive_days = conversions.select(
        "viewer_id",
        F.explode(F.array(day, F.date_sub(day, 1))).alias("day"),
        F.lit(1).alias("hit"),
    ).distinct()
    return (
        star.of_known_viewers(
            viewer_days.join(positive_days, ["viewer_id", "day"], "left")
        )
        .groupBy("shown", F.zeroifnull("hit").alias("label"))
        .agg(F.count("*").alias("examples"))
    )


def fit_format_effects(examples: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Fit an intercept and one coefficient per format on ``ln(1 + exposures)``.

    The fit minimises the mean log loss plus ``l2_penalty`` times the sum of squared coefficients.
    Coefficients are null unless both classes are present.
    """
    examples = checkpoint(examples)
    coefficients = [None] * (1 + len(AD_FORMATS))
    if examples.select("label").distinct().count() == 2:
        regression = LogisticRegression(
            weightCol="examples",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-9,
            maxIter=200,
        )
        features = array_to_vector(F.transform("shown", lambda count: F.log1p(count)))
        model = regression.fit(examples.withColumn("features", features))
        coefficients = [model.intercept, *map(float, model.coefficients.toArray())]
    term_conditions = [
        F.lit(True),
        *(F.col("shown")[i] > 0 for i in range(len(AD_FORMATS))),
    ]
    count, label = F.col("examples"), F.col("label")
    terms = (
        F.struct(
            F.lit(term).alias("term"),
            F.lit(coefficient).cast("double").alias("coefficient"),
            F.zeroifnull(F.sum(F.when(condition, count))).alias("examples"),
            F.zeroifnull(F.sum(F.when(condition, count * label))).alias("positives"),
        )
        for term, coefficient, condition in zip(
            ("intercept", *AD_FORMATS), coefficients, term_conditions, strict=True
        )
    )
    return examples.agg(F.array(*terms).alias("terms")).select(F.inline("terms"))

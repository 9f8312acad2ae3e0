"""Score toxicity using the likelihood ratio between a toxic and a non-toxic language model.

The models are fitted on a bounded sample of the labelled documents. Platt scaling, fitted on
held-out examples, converts their per-token log-likelihood ratio into a probability.
Scoring broadcasts the models and makes a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.corpus import select_texts
from adloom.llm.expressions import bind, tokenize_unicode_lower, shingle_hashes
from adloom.llm.kneser_ney import (
    ORDINARY,
    TOXIC,
    KneserNeyPair,
    KneserNeySettings,
    fit_kneser_ney,
)
from adloom.llm.tasks import Batches, map_batches, slice_text_batches
from adloom.operators.joins import union_by_name
from adloom.sources.scratch import materialize_to_parquet

# One of these folds is held out for calibration.
_CALIBRATION_FOLDS = 4
_FAMILY_SHINGLE_WORDS = 5
_NEWTON_STEPS = 100
_RIDGE = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the Platt scaling parameters for their log-likelihood ratio."""

    language_models: KneserNeyPair
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``log_ratio`` and a ``score`` from 0 to 1 for every row.

        Scores depend only on the text, so duplicate rows get the same score. Null or empty text
        is scored as just the end token.
        """
        log_ratios = _compute_log_ratios(
            select_texts(docs), self.language_models, "doc_id"
        )
        log_odds = self.slope * F.col("log_ratio") + self.intercept
        return log_ratios.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    settings: KneserNeySettings = KneserNeySettings(),
) -> ToxicityModel:
    """Fit the model on at most ``examples_per_class`` documents from each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Documents are sampled by a hash of the id.
    Null labels and labels with no matching document are ignored, and conflicting labels resolve
    to toxic. If a class has no examples, every score is the smoothed fraction of toxic labels.
    """
    labels = materialize_to_parquet(_get_valid_labels(docs, labels))
    examples = materialize_to_parquet(
        _sample_examples(docs, labels, examples_per_class)
    )
    label_counts = dict(labels.groupBy("toxic").count().collect())
    toxic_prior = (label_counts.get(TOXIC, 0) + 0.5) / (sum(label_counts.values()) + 5)

    models = fit_kneser_ney(examples, settings)
    is_holdout = F.pmod(F.xxhash64("family"), F.lit(_CALIBRATION_FOLDS)) == 0
    if examples.select(is_holdout, "toxic").distinct().count() == 4:
        train_split_models = fit_kneser_ney(examples.filter(~is_holdout), settings)
        calibration_df = _compute_log_ratios(
            examples.filter(is_holdout), train_split_models, "toxic"
        )
    else:  # Too few examples to have both classes in both splits.
        calibration_df = _compute_log_ratios(examples, models, "toxic")
    calibration_labels, log_ratios = (
        column.to_numpy() for column in calibration_df.toArrow().columns
    )
    return ToxicityModel(
        models, *fit_platt_scaling(log_ratios, calibration_labels == TOXIC, toxic_prior)
    )


def fit_platt_scaling(
    log_ratios: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept, adjusted for the corpus's class prior."""
    prior_log_odds = float(np.log(toxic_prior / (1 - toxic_prior)))
    n_toxic = int(is_toxic.sum())
    n_non_toxic = int((~is_toxic).sum())
    if not n_toxic or not n_non_toxic:
        return 0.0, prior_log_odds
    # Clip the extreme ratios of very short texts so they do not flatten the calibration curve.
    clip_bounds = np.quantile(log_ratios[~is_toxic], 0.25), np.quantile(
        log_ratios[is_toxic], 0.75
    )
    features = np.stack(
        [np.clip(log_ratios, *sorted(clip_bounds)), np.ones(len(log_ratios))], axis=1
    )
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + _RIDGE * np.eye(2)
        gradient = features.T @ (targets - probs) - _RIDGE * weights
        weights += np.linalg.solve(hessian, gradient) / 2
    slope, intercept = weights.tolist()
    if slope <= 0:
        return 0.0, prior_log_odds
    return slope, intercept + prior_log_odds - float(np.log(n_toxic / n_non_toxic))


def _get_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    typed_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("toxic").cast("bigint")
    )
    return (
        typed_labels.filter(F.col("toxic").isin(ORDINARY, TOXIC))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(select_texts(docs).select("doc_id").distinct(), "doc_id", "left_semi")
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    """Sample ``text`` and ``toxic``, deduplicating each class by id and near-duplicate ``family``.

    Near-duplicates would otherwise count as independent evidence. Most share the same MinHash.
    """
    sampled_labels = union_by_name(
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_class)
        for label in (ORDINARY, TOXIC)
    )
    min_hash = bind(
        tokenize_unicode_lower(F.col("text")),
        lambda words: F.array_min(shingle_hashes(words, _FAMILY_SHINGLE_WORDS)),
    )
    return (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("toxic", "doc_id")
        .agg(F.min("text").alias("text"))
        .groupBy("toxic", min_hash.alias("family"))
        .agg(F.min("text").alias("text"))
    )


def _compute_log_ratios(
    df: DataFrame, models: KneserNeyPair, passthrough_col: str
) -> DataFrame:
    """Return the bigint column ``passthrough_col`` and the ``log_ratio`` for each row."""
    broadcast_models = df.sparkSession.sparkContext.broadcast(models)

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            log_ratios = broadcast_models.value.log_ratios(batch["text"])
            yield pa.record_batch(
                {passthrough_col: batch[passthrough_col], "log_ratio": log_ratios}
            )

    return map_batches(
        df.select(passthrough_col, "text"),
        score_batches,
        f"{passthrough_col} bigint, log_ratio double",
    )

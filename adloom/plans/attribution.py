"""Jobs that attribute conversions to prior ad exposures and audit stored attributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.time import DAY
from adloom.operators import attribution, claims
from adloom.operators.touches import Touches
from adloom.sources.catalog import Schema
from adloom.sources.loading import open_inputs


def attribution_chain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each stored attribution to its conversion, exposure, ad and campaign."""
    table_names = ("attributions", "conversions", "exposures", "ads", "campaigns")
    return claims.join_claim_references(*_read_tables(spark, input_dir, *table_names))


def attribution_stored_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the value of stored attributions by campaign and model."""
    return claims.aggregate_claimed_value(attribution_chain(spark, input_dir))


def attribution_stored_audit(
    spark: SparkSession, input_dir: str, *, lookback_days: float = 7
) -> DataFrame:
    """Validate stored attributions against the source data and check their weight totals."""
    tables = _read_tables(spark, input_dir, "attributions", "conversions", "exposures")
    return claims.audit_claims(*tables, lookback_days * DAY)


def conversion_touches(
    spark: SparkSession, input_dir: str, *, lookback_days: float = 7
) -> DataFrame:
    """Match each conversion to its viewer's exposures within the lookback window."""
    return _build_touches(spark, input_dir, lookback_days).pairs().drop("weight")


def attribution_first_touch(
    spark: SparkSession, input_dir: str, *, lookback_days: float = 7
) -> DataFrame:
    """Credit each conversion to the campaign of its first touch in the lookback window."""
    return attribution.compute_campaign_credit(
        _build_touches(spark, input_dir, lookback_days), "first_touch"
    )


def attribution_last_touch(
    spark: SparkSession, input_dir: str, *, lookback_days: float = 7
) -> DataFrame:
    """Credit each conversion to the campaign of its last touch in the lookback window."""
    return attribution.compute_campaign_credit(
        _build_touches(spark, input_dir, lookback_days), "last_touch"
    )


def attribution_linear(
    spark: SparkSession, input_dir: str, *, lookback_days: float = 7
) -> DataFrame:
    """Split conversion credit equally across touches in the lookback window and sum by campaign."""
    return attribution.compute_campaign_credit(
        _build_touches(spark, input_dir, lookback_days), "linear"
    )


def attribution_time_decay(
    spark: SparkSession,
    input_dir: str,
    *,
    lookback_days: float = 7,
    half_life_days: float = 1,
) -> DataFrame:
    """Split conversion credit across touches with exponential time decay and sum by campaign."""
    touches = _build_touches(spark, input_dir, lookback_days)
    return attribution.compute_campaign_credit(
        touches, "time_decay", half_life_days * DAY
    )


def attribution_rebuild(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    lookback_days: float = 7,
    half_life_days: float = 1,
) -> DataFrame:
    """Rebuild attributions for all four models and save them if their weight totals are valid."""
    touches = _build_touches(spark, input_dir, lookback_days)
    return Schema.open(spark, schema_name).save(
        "attributions_rebuilt",
        attribution.build_attributions(touches, half_life_days * DAY),
        check=attribution.require_whole_weights,
    )


def attribution_lookback_sensitivity(
    spark: SparkSession,
    input_dir: str,
    *,
    lookback_days: tuple[int, ...] = (1, 7, 14, 30),
) -> DataFrame:
    """Compare last-touch credit and unattributed conversions across lookback windows."""
    tables = _read_tables(spark, input_dir, "conversions", "exposures", "ads")
    return attribution.compute_lookback_sensitivity(*tables, lookback_days)


def campaign_return_on_budget(
    spark: SparkSession,
    input_dir: str,
    *,
    model: str = "linear",
    lookback_days: float = 7,
) -> DataFrame:
    """Report each campaign's delivery, credit, CPM, cost per conversion and return on budget."""
    credit = attribution.compute_campaign_credit(
        _build_touches(spark, input_dir, lookback_days), model
    )
    tables = _read_tables(spark, input_dir, "exposures", "ads", "campaigns")
    return attribution.return_on_budget(credit, *tables)


def conversion_paths(
    spark: SparkSession, input_dir: str, *, lookback_days: float = 7
) -> DataFrame:
    """Aggregate conversion count and value by the preceding sequence of ad formats."""
    return attribution.aggregate_conversion_paths(
        _build_touches(spark, input_dir, lookback_days)
    )


def conversion_lag(
    spark: SparkSession, input_dir: str, *, lookback_days: float = 7
) -> DataFrame:
    """Measure the time from last touch to conversion, by campaign and conversion type."""
    return attribution.compute_conversion_lag(
        _build_touches(spark, input_dir, lookback_days)
    )


def _read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    return [open_inputs(spark, input_dir).table(name) for name in names]


def _build_touches(
    spark: SparkSession, input_dir: str, lookback_days: float
) -> Touches:
    tables = _read_tables(spark, input_dir, "conversions", "exposures", "ads")
    return Touches(*tables, lookback_days * DAY)

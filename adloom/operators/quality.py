"""Data quality checks to run on the advertising tables before they are joined or shared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.operators.joins import join_salted, union_by_name
from adloom.operators.star import StarSchema
from adloom.session import prepare_join_lookup, broadcast_if_small
from adloom.sources.columns import AD_TABLES, REFERENCES, id_column
from adloom.sources.files import TableSource

_INTEGRITY_COUNTS = (
    "row_count",
    "repeated_rows",
    "null_rows",
    "orphan_rows",
    "orphan_ids",
    "unused_parents",
)


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's position, row count and null count, computed in a single scan."""
    column_stats = (
        F.struct(
            F.lit(table_name.lower()).alias("table_name"),
            F.lit(column.lower()).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
        )
        for position, column in enumerate(df.columns, start=1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def validate_exposures(star: StarSchema) -> DataFrame:
    """Add the ``reasons`` each exposure would be dropped from the fact table or get a null year.

    Exposures are joined to the small set of unknown viewer ids rather than the full viewers
    table, which usually avoids shuffling the wide exposure rows.
    """
    viewer_id = F.col("viewer_id")
    ad_id = F.col("ad_id")
    unknown_viewers = prepare_join_lookup(
        star.exposures.select(viewer_id)
        .distinct()
        .join(star.viewers, "viewer_id", "left_anti")
        .withColumn("stranger", F.lit(True))
    )
    ads = star.ads.select("ad_id", "campaign_id", F.lit(True).alias("known_ad"))
    campaigns = star.campaigns.select(
        "campaign_id", F.lit(True).alias("known_campaign")
    )
    checks = {
        "null_viewer": viewer_id.isNull(),
        "unknown_viewer": F.col("stranger"),
        "null_ad": ad_id.isNull(),
        "unknown_ad": ad_id.isNotNull() & F.col("known_ad").isNull(),
        "no_campaign": F.col("known_ad") & F.col("known_campaign").isNull(),
        "null_timestamp": F.col("timestamp").isNull(),
    }
    reasons = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return (
        join_salted(star.exposures, unknown_viewers, ["viewer_id"], "left")
        .join(broadcast_if_small(ads), "ad_id", "left")
        .join(broadcast_if_small(campaigns), "campaign_id", "left")
        .select(*star.exposures.columns, reasons.alias("reasons"))
    )


def check_referential_integrity(source: TableSource) -> DataFrame:
    """Count nulls, orphans, duplicates and unreferenced parents for each foreign key."""
    counts = union_by_name(
        _compute_key_integrity_counts(source, table) for table in AD_TABLES
    )
    return counts.groupBy("reference_name").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _INTEGRITY_COUNTS)
    )


def _compute_key_integrity_counts(source: TableSource, table: str) -> DataFrame:
    """Aggregate a table's ids with the foreign keys to them, using one shuffle and no join."""
    key = id_column(table)
    children = [child for child, parent in REFERENCES if parent == table]
    all_keys = union_by_name(
        source.table(name).select(key, F.lit(1).alias(name))
        for name in (table, *children)
    )
    per_id = all_keys.groupBy(key).agg(
        *(F.count(name).alias(name) for name in (table, *children))
    )
    exists = F.col(table) > 0
    is_orphan = F.col(key).isNotNull() & ~exists

    def build_stats(child: str, parent: str, **counts: Column) -> Column:
        fields = (
            counts.get(n, F.lit(0)).cast("bigint").alias(n) for n in _INTEGRITY_COUNTS
        )
        return F.struct(
            F.lit(f"{child}.{id_column(parent)}").alias("reference_name"), *fields
        )

    num_rows = F.sum(table)
    child_stats = [
        build_stats(
            table,
            parent,
            row_count=num_rows,
            repeated_rows=num_rows - F.count_if(exists),
        )
        for child, parent in REFERENCES
        if child == table
    ]
    parent_stats = [
        build_stats(
            child,
            table,
            null_rows=F.sum(F.when(F.col(key).isNull(), F.col(child))),
            orphan_rows=F.sum(F.when(is_orphan, F.col(child))),
            orphan_ids=F.count_if(is_orphan & (F.col(child) > 0)),
            unused_parents=F.count_if(exists & (F.col(child) == 0)),
        )
        for child in children
    ]
    return per_id.agg(F.array(*child_stats, *parent_stats).alias("found")).select(
        F.inline("found")
    )

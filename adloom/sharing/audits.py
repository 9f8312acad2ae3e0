"""Provider audit reports on share contents, recipient access and read requests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.operators.joins import join_null_safe, union_by_name
from adloom.operators.kpis import (
    KPI_TABLE,
    TOTAL_COLUMNS,
    age_sums,
    mean_age,
    with_budget,
)
from adloom.operators.star import FACT_PARTITIONS, FACT_TABLE, StarSchema, exposure_year
from adloom.session import (
    prepare_join_lookup,
    broadcast_if_small,
    checkpoint,
    create_literal_df,
)
from adloom.sharing.entitlements import (
    WHOLE_SCHEMA,
    Permissions,
    join_covering_objects,
    filter_fact_objects,
    explode_with_wildcard,
    filter_active_objects,
)
from adloom.sharing.registry import Registry, SharedObject
from adloom.sources.columns import AD_TABLES
from adloom.sources.files import TableSource

_SLICE_KEYS = ("table_name", "campaign_id", "year_like")
_SLICE_DDL = ", ".join(f"{name} string" for name in _SLICE_KEYS)
_ENTRY_DDL = (
    f"share_name string, object_name string, {_SLICE_DDL}, with_history boolean,"
    " recipients array<string>, redundant boolean"
)


def build_share_inventory(source: TableSource, objects: DataFrame) -> DataFrame:
    """Return row counts per active object and table, plus viewer count and time range for facts."""
    star = StarSchema.of(source)
    agg_exprs = (
        F.sum("row_count").alias("row_count"),
        F.min("first_exposure").alias("first_exposure"),
        F.max("last_exposure").alias("last_exposure"),
    )

    def agg_by_viewer(df: DataFrame, *keys: str) -> DataFrame:
        group_cols = ["viewer_id", *keys]
        return star.shards.summarise(
            df, lambda shard: shard.groupBy(*group_cols).agg(*agg_exprs)
        )

    bounds = (
        F.col("timestamp").alias(name) for name in ("first_exposure", "last_exposure")
    )
    count_col = F.lit(1).alias("row_count")
    events = star.placed().select(
        "viewer_id", "campaign_id", exposure_year(), count_col, *bounds
    )
    viewer_stats = checkpoint(
        star.of_known_viewers(agg_by_viewer(events, *FACT_PARTITIONS))
    )
    partitions = viewer_stats.select(*FACT_PARTITIONS).distinct()
    tables = [*AD_TABLES, FACT_TABLE, KPI_TABLE]
    table = F.col("table_name")
    source_table = F.col("source_table")
    resolved = F.when(source_table == WHOLE_SCHEMA, F.lit(tables)).otherwise(
        F.array(source_table)
    )
    entries = (
        filter_active_objects(objects)
        .withColumn("table_name", F.explode(resolved))
        .filter(table.isin(tables))
        .withColumn(
            "scope", F.when(table.isin(FACT_TABLE, KPI_TABLE), F.col("campaign_id"))
        )
        .withColumn("year_like", F.when(table == FACT_TABLE, F.col("year_like")))
    )
    # Many objects reference the same slice, so deduplicate slices before aggregating.
    covered = join_covering_objects(partitions, filter_active_objects(objects))
    slices = prepare_join_lookup(
        covered.select(*FACT_PARTITIONS, "scope", "year_like").distinct()
    )
    fact_stats = (
        agg_by_viewer(
            join_null_safe(viewer_stats, slices, FACT_PARTITIONS), "scope", "year_like"
        )
        .groupBy(F.lit(FACT_TABLE).alias("table_name"), "scope", "year_like")
        .agg(F.count("*").alias("viewers"), *agg_exprs)
    )
    kpi_stats = (
        partitions.withColumn("scope", explode_with_wildcard("campaign_id"))
        .groupBy(F.lit(KPI_TABLE).alias("table_name"), "scope")
        .agg(F.count_distinct("campaign_id").alias("row_count"))
    )
    ad_table_stats = (
        row_count(source.table(name), table_name=name) for name in AD_TABLES
    )
    stats = union_by_name([fact_stats, kpi_stats, *ad_table_stats])
    return join_null_safe(
        entries, stats, ["table_name", "scope", "year_like"], "left"
    ).select(
        "object_id",
        "table_name",
        "share_name",
        "object_name",
        F.zeroifnull("row_count").alias("row_count"),
        F.when(table == FACT_TABLE, F.zeroifnull("viewers")).alias("viewers"),
        "first_exposure",
        "last_exposure",
    )


def audit_registry_shares(registry: Registry) -> DataFrame:
    """Return row and viewer counts per registry object and table, from the schema's saved tables.

    An entry is ``redundant`` if another object in the same share exposes the whole table.
    """
    schema, entries = registry.schema, []
    for share in registry.share_names():
        exposed = [
            (shared, table)
            for shared in registry.contents(share).values()
            for table in shared.tables_in(schema)
        ]
        recipients = registry.holders(share)
        for shared, table in exposed:
            others = (other for parent, other in exposed if parent is not shared)
            redundant = _get_slice_key(SharedObject(table.source_table)) in map(
                _get_slice_key, others
            )
            with_history = (
                None if shared.source_table == WHOLE_SCHEMA else shared.with_history
            )
            entries.append(
                (
                    share,
                    shared.alias,
                    *_get_slice_key(table),
                    with_history,
                    recipients,
                    redundant,
                )
            )

    def compute_stats(
        table: str, campaign_id: str | None, year_like: str | None
    ) -> DataFrame:
        df = SharedObject(table, None, campaign_id, year_like).restrict(
            schema.table(table)
        )
        viewers = (
            F.count_distinct("viewer_id") if "viewer_id" in df.columns else F.lit(None)
        )
        key_cols = map(F.lit, (table, campaign_id, year_like))
        return df.agg(*key_cols, F.count("*"), viewers).toDF(
            *_SLICE_KEYS, "row_count", "viewers"
        )

    # Several entries can reference the same slice, so deduplicate slices before aggregating.
    slice_keys = dict.fromkeys(entry[2:5] for entry in entries)
    empty_df = create_literal_df(
        schema.spark, [], f"{_SLICE_DDL}, row_count bigint, viewers bigint"
    )
    stats = union_by_name([empty_df, *(compute_stats(*key) for key in slice_keys)])
    entries_df = create_literal_df(schema.spark, entries, _ENTRY_DDL)
    metadata_cols = entries_df.drop("redundant").columns
    joined = join_null_safe(entries_df, stats, _SLICE_KEYS)
    return joined.select(*metadata_cols, "row_count", "viewers", "redundant")


def _get_slice_key(shared: SharedObject) -> tuple[str, str | None, str | None]:
    campaign_id = shared.campaign_id if shared.sliced_by_campaign else None
    return (
        shared.source_table,
        campaign_id,
        shared.year_like if shared.sliced_by_year else None,
    )


def audit_access_over_time(
    facts: DataFrame,
    permissions: Permissions,
    recipients: DataFrame,
    timestamps: Sequence[datetime],
) -> DataFrame:
    """Report each recipient's access at each timestamp, and the rows lost since the previous one.

    ``timestamps`` must be in ascending order. Fact rows are counted once per partition, and only
    those counts are compared.
    """
    partition_sizes = checkpoint(
        facts.groupBy(*FACT_PARTITIONS).agg(F.count("*").alias("size"))
    )
    snapshots = {i: permissions.as_of(ts) for i, ts in enumerate(timestamps)}
    active_objects = union_by_name(
        filter_active_objects(snapshot.held_objects()).withColumn("moment", F.lit(i))
        for i, snapshot in snapshots.items()
    )
    active_grants = union_by_name(
        snapshot.grants.filter(F.col("revoked_at").isNull()).withColumn(
            "moment", F.lit(i)
        )
        for i, snapshot in snapshots.items()
    )
    keys = ["recipient_name", "moment"]
    index_col = F.col("moment")
    is_covered, was_covered = (
        F.array_contains("covered", i) for i in (index_col, index_col - 1)
    )
    row_counts = (
        join_covering_objects(partition_sizes, active_objects)
        .groupBy("recipient_name", *FACT_PARTITIONS, "size")
        .agg(F.collect_set("moment").alias("covered"))
        .withColumn("moment", F.explode(F.lit(list(snapshots))))
        .groupBy(*keys)
        .agg(
            F.sum(F.when(is_covered, F.col("size"))).alias("row_count"),
            F.sum(F.when(was_covered & ~is_covered, F.col("size"))).alias("lost_rows"),
        )
    )
    share_counts = active_grants.groupBy(*keys).agg(
        F.count_distinct("share_name").alias("shares")
    )
    dates = F.posexplode(F.lit([ts.date() for ts in timestamps])).alias(
        "moment", "as_of_date"
    )
    return (
        recipients.select("recipient_name")
        .distinct()
        .select("*", dates)
        .join(share_counts, keys, "left")
        .join(
            active_objects.groupBy(*keys).agg(F.count("*").alias("objects")),
            keys,
            "left",
        )
        .join(row_counts, keys, "left")
        .select(
            "as_of_date",
            "recipient_name",
            "shares",
            "objects",
            "row_count",
            "lost_rows",
        )
        .fillna(0)
    )


def row_count(df: DataFrame, **labels: str | int) -> DataFrame:
    """Return a single row with ``labels`` as literal columns and the ``row_count`` of ``df``."""
    label_cols = (F.lit(value).alias(name) for name, value in labels.items())
    return df.agg(*label_cols, F.count("*").alias("row_count"))


def find_withdrawn_partitions(
    partition_sizes: DataFrame, permissions: Permissions
) -> DataFrame:
    """Find partitions covered by removed objects, per recipient, and flag those still readable."""
    return (
        join_covering_objects(partition_sizes, permissions.held_objects())
        .groupBy("recipient_name", *FACT_PARTITIONS, "row_count")
        .agg(
            F.count("removed_at").alias("removed_objects"),
            F.bool_or(F.col("removed_at").isNull()).alias("still_readable"),
        )
        .filter(F.col("removed_objects") > 0)
    )


def find_overlapping_objects(
    partition_sizes: DataFrame, objects: DataFrame
) -> DataFrame:
    """Find object pairs in a share with overlapping fact rows, using only partition row counts."""
    join_keys = ["share_name", *FACT_PARTITIONS]
    object_size = F.sum("row_count").over(Window.partitionBy("object_id")).alias("size")
    covered = checkpoint(
        join_covering_objects(partition_sizes, filter_active_objects(objects)).select(
            *join_keys, "object_id", object_size, "row_count"
        )
    )
    left = covered.toDF(*join_keys, "object_a", "rows_a", "row_count")
    right = covered.drop("row_count").toDF(*join_keys, "object_b", "rows_b")
    a_within_b, b_within_a = (
        F.col("common_rows") == F.col(name) for name in ("rows_a", "rows_b")
    )
    relation = (
        F.when(a_within_b & b_within_a, "same")
        .when(a_within_b, "a_within_b")
        .when(b_within_a, "b_within_a")
        .otherwise("partial")
    )
    return (
        join_null_safe(left, right, join_keys)
        .filter(F.col("object_a") < F.col("object_b"))
        .groupBy("object_a", "object_b", "share_name", "rows_a", "rows_b")
        .agg(F.sum("row_count").alias("common_rows"))
        .withColumn("relation", relation)
    )


def compute_recipient_kpis(star: StarSchema, permissions: Permissions) -> DataFrame:
    """Compute campaign KPIs for each recipient over the rows it is entitled to read.

    A campaign's viewers are grouped into cohorts by their set of exposure years, and a recipient
    sees a whole cohort if it can read any of those years. Exposures can therefore be pre-aggregated
    by cohort instead of being duplicated for each recipient.
    """
    viewer_window = Window.partitionBy("viewer_id", "campaign_id")
    years = F.sort_array(F.collect_list(F.struct("exposure_year")).over(viewer_window))
    cohorts = checkpoint(
        star.per_viewer("campaign_id", exposure_year(), profile=("age",))
        .withColumn("cohort", years)
        .groupBy(*FACT_PARTITIONS, "cohort")
        .agg(
            F.count("*").alias("total_viewers"),
            F.sum("exposures").alias("total_exposures"),
            *age_sums("exposures"),
        )
    )
    sum_exprs = [
        F.sum(c).alias(c) for c in ("total_exposures", "age_sum", "aged_exposures")
    ]
    totals = (
        permissions.entitled_rows(cohorts)
        .groupBy("recipient_name", "campaign_id", "cohort", "total_viewers")
        .agg(*sum_exprs)
        .groupBy("recipient_name", "campaign_id")
        .agg(F.sum("total_viewers").alias("total_viewers"), *sum_exprs)
    )
    return (
        with_budget(totals, star.campaigns)
        .withColumn("avg_age", mean_age())
        .select("recipient_name", "campaign_id", *TOTAL_COLUMNS)
    )


def find_viewer_disclosures(star: StarSchema, permissions: Permissions) -> DataFrame:
    """List the recipients that can read each viewer's exposures with ``viewer_id`` unmasked."""
    partition_recipients = prepare_join_lookup(
        permissions.entitlements(star.partitions())
        .filter(~F.array_contains("withheld_columns", "viewer_id"))
        .groupBy(*FACT_PARTITIONS)
        .agg(F.sort_array(F.collect_set("recipient_name")).alias("recipients"))
    )
    viewer_exposures = star.per_viewer("campaign_id", exposure_year(), once=True)
    disclosures = (
        join_null_safe(viewer_exposures, partition_recipients, FACT_PARTITIONS)
        .groupBy("viewer_id")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("recipients"))).alias(
                "recipients"
            ),
            F.sum("exposures").alias("exposures"),
            F.size(F.collect_set("campaign_id")).cast("bigint").alias("campaigns"),
        )
    )
    return star.viewers.join(disclosures, "viewer_id", "left").select(
        "viewer_id",
        F.sort_array(F.coalesce("recipients", F.array())).alias("recipients"),
        F.zeroifnull("exposures").alias("disclosed_exposures"),
        F.zeroifnull("campaigns").alias("disclosed_campaigns"),
    )


def check_requests(requests: DataFrame, permissions: Permissions) -> DataFrame:
    """Add an ``outcome`` to each read request from the objects and grants active at request time.

    Grants are aggregated to one row per share and recipient to avoid join fan-out.
    """
    requested_at = F.col("requested_at")

    def is_active(start: Column, end: Column) -> Column:
        return (
            (start <= requested_at) & (end.isNull() | (requested_at < end))
        ).eqNullSafe(True)

    grants = permissions.grants.groupBy("share_name", "recipient_name").agg(
        F.collect_list(F.struct("grant_id", "granted_at", "revoked_at")).alias("grants")
    )
    active_grants = F.filter(
        "grants", lambda g: is_active(g["granted_at"], g["revoked_at"])
    )
    outcome = (
        F.when(~is_active(F.col("added_at"), F.col("removed_at")), "no_object")
        .when(F.col("grant_id").isNull(), "no_grant")
        .when(F.col("as_of_version").isNotNull() & ~F.col("with_history"), "no_history")
        .otherwise("allowed")
    )
    return (
        requests.join(broadcast_if_small(permissions.objects), "object_id", "left")
        .join(broadcast_if_small(grants), ["share_name", "recipient_name"], "left")
        .withColumn("grant_id", F.array_min(active_grants["grant_id"]))
        .select(*requests.columns, outcome.alias("outcome"), "share_name", "grant_id")
        .withColumn(
            "grant_id", F.when(F.col("outcome") == "allowed", F.col("grant_id"))
        )
    )


def compute_transfer_sizes(
    requests: DataFrame, objects: DataFrame, growth: DataFrame
) -> DataFrame:
    """Add the ``row_count`` of fact rows each request would transfer, using ``partition_growth``.

    Row count deltas per version are precomputed for every combination of object and filters, so
    each request needs one lookup and no join to the fact table. The count is null for requests
    that do not read fact rows.
    """
    lookup_keys = ["object_id", "filter_campaign_id", "filter_year"]
    growth_lookup = prepare_join_lookup(
        join_covering_objects(growth, objects)
        .withColumn("filter_campaign_id", explode_with_wildcard("campaign_id"))
        .withColumn("filter_year", explode_with_wildcard("exposure_year"))
        .groupBy(*lookup_keys, "commit_version")
        .agg(F.sum("added").alias("added"))
        .groupBy(*lookup_keys)
        .agg(F.collect_list(F.struct("commit_version", "added")).alias("growth"))
    )

    def add_commit_rows(acc: Column, commit: Column) -> Column:
        is_after_version = commit["commit_version"] > F.col("as_of_version")
        return acc + F.when(is_after_version, 0).otherwise(commit["added"])

    total_rows = F.aggregate("growth", F.lit(0).cast("bigint"), add_commit_rows)
    fact_objects = filter_fact_objects(objects).select(
        "object_id", F.lit(True).alias("for_facts")
    )
    return (
        join_null_safe(requests, growth_lookup, lookup_keys, "left")
        .join(broadcast_if_small(fact_objects), "object_id", "left")
        .withColumn("row_count", F.when(F.col("for_facts"), F.zeroifnull(total_rows)))
        .select(*requests.columns, "row_count")
    )


def summarize_share_usage(
    requests: DataFrame, permissions: Permissions, growth: DataFrame
) -> DataFrame:
    """Summarize requests, denials and fact rows served per recipient and share."""
    allowed = F.col("outcome") == "allowed"
    return (
        compute_transfer_sizes(
            check_requests(requests, permissions), permissions.objects, growth
        )
        .groupBy("recipient_name", "share_name")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~allowed).alias("refused"),
            F.count_if(allowed & F.col("as_of_version").isNotNull()).alias(
                "history_reads"
            ),
            F.zeroifnull(F.sum(F.when(allowed, F.col("row_count")))).alias(
                "fact_rows_served"
            ),
            F.max(F.when(allowed, F.col("requested_at"))).alias("last_read"),
        )
    )

"""Jobs that share tables, slices, views and schemas, then read them as the recipient.

Each job also attempts an unauthorized read and fails if access is not denied.
An existing fact table in the schema is shared as is and never rebuilt.
"""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.time import instant
from adloom.maintenance.layout import get_or_create_fact_table, sync_kpi_table
from adloom.operators.joins import union_by_name
from adloom.operators.kpis import KPI_TABLE
from adloom.operators.quality import profile_columns
from adloom.operators.star import FACT_TABLE, STAR_TABLES, StarSchema
from adloom.sharing.audits import (
    audit_access_over_time,
    audit_registry_shares,
    row_count,
)
from adloom.sharing.changes import collect_share_changes, verify_access_revoked
from adloom.sharing.entitlements import WHOLE_SCHEMA, Permissions
from adloom.sharing.registry import Recipient, Registry, SharedObject, must_be_refused
from adloom.sources.catalog import Schema
from adloom.sources.columns import AD_TABLES, COLUMNS
from adloom.sources.loading import load_tables, open_inputs, open_schema_with_inputs

DAILY_DELIVERY_VIEW = """
    SELECT campaign_id, CAST(exposure_timestamp AS DATE) AS exposure_date, device_type,
           count(*) AS exposures, count(DISTINCT viewer_id) AS viewers
    FROM {facts}
    GROUP BY campaign_id, CAST(exposure_timestamp AS DATE), device_type
"""


def share_setup(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    open_share: str = "open",
    partner_share: str = "partner",
    open_recipient: str = "recipient_open",
    partner_recipient: str = "recipient_partner",
) -> DataFrame:
    """Create the open and partner shares, grant access, and list what each recipient can read.

    The open share contains viewers, the KPIs and one year of one campaign's fact rows. The partner
    share starts with the KPIs and two slices; one slice is then removed and the whole schema added.
    """
    schema = open_schema_with_inputs(spark, input_dir, schema_name, AD_TABLES)
    get_or_create_fact_table(schema)
    sync_kpi_table(schema)
    year_slice = SharedObject(
        FACT_TABLE, "campaign_raw_camp032_2024", "CAMP032", "2024", True
    )
    campaign_slice = SharedObject(
        FACT_TABLE, "campaign_raw_camp032", "CAMP032", with_history=True
    )
    kpi_slice = SharedObject(KPI_TABLE, "campaign_kpis_camp001", "CAMP001")
    all_kpis = SharedObject(KPI_TABLE)

    registry = Registry(schema)
    open_reader = registry.offer(
        open_share, open_recipient, SharedObject("viewers"), all_kpis, year_slice
    )
    already_removed = campaign_slice.alias in registry.contents(
        partner_share, removed=True
    )
    slices = [kpi_slice] if already_removed else [kpi_slice, campaign_slice]
    partner_reader = registry.offer(partner_share, partner_recipient, all_kpis, *slices)
    registry.remove(partner_share, campaign_slice.alias)
    registry.add(partner_share, SharedObject(WHOLE_SCHEMA))
    with must_be_refused():
        partner_reader.read(partner_share, campaign_slice.alias)

    return union_by_name(
        row_count(
            df,
            recipient_name=recipient.name,
            object_name=shared_object.alias,
            share_name=share,
            source_table=shared_object.source_table,
        )
        for share, recipient in (
            (open_share, open_reader),
            (partner_share, partner_reader),
        )
        for shared_object, df in recipient.read_all(share).items()
    )


def share_record_audit(
    spark: SparkSession, input_dir: str, *, schema_name: str | None = None
) -> DataFrame:
    """Audit the schema's registered shares: slices, history, recipients, row counts and redundancy.

    Runs ``share_setup`` first if the schema has no shares.
    """
    return audit_registry_shares(
        _ensure_registry_with_shares(spark, input_dir, schema_name)
    )


def share_edit(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    action: str = "grant",
    share: str = "open",
    name: str = "recipient_partner",
    table: str | None = None,
    campaign_id: str | None = None,
    year_like: str | None = None,
    with_history: bool = False,
) -> DataFrame:
    """Apply one metadata-only change to a share and return the updated share audit.

    ``name`` is the object name for ``add`` and ``remove``, and the recipient name for ``grant``
    and ``revoke``. ``table`` is the source table of an added object and defaults to ``name``.
    Runs ``share_setup`` first if the schema has no shares.
    """
    new_object = SharedObject(table or name, name, campaign_id, year_like, with_history)
    actions = {
        "add": lambda registry: registry.add(share, new_object),
        "remove": lambda registry: registry.remove(share, name),
        "grant": lambda registry: registry.grant(share, name),
        "revoke": lambda registry: registry.revoke(share, name),
    }
    if action not in actions:
        raise ValueError(f"action must be one of {', '.join(actions)}")
    registry = _ensure_registry_with_shares(spark, input_dir, schema_name)
    actions[action](registry)
    return audit_registry_shares(registry)


def share_change_replay(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    pauses: tuple[datetime, ...] = (
        datetime(2024, 8, 27),
        datetime(2024, 9, 1),
        datetime(2024, 9, 15),
        datetime(2024, 10, 1),
    ),
) -> DataFrame:
    """Replay the object and grant change log, and audit access as of each time in ``pauses``."""
    schema = open_schema_with_inputs(spark, input_dir, schema_name, STAR_TABLES)
    facts = get_or_create_fact_table(schema)
    registry = Registry(schema)
    permission_log = Permissions.of(open_inputs(spark, input_dir))
    changes = collect_share_changes(permission_log)
    cutoffs = sorted(pauses)
    for previous_cutoff, cutoff in pairwise([datetime.min, *cutoffs]):
        batch = [change for change in changes if previous_cutoff < change.at <= cutoff]
        registry.apply(batch)
        verify_access_revoked(registry, batch)
    return audit_access_over_time(
        facts, registry.permissions(), permission_log.grants, cutoffs
    )


def share_whole_table(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    table: str = "viewers",
    alias: str = "viewers_partner",
    recipient_name: str = "recipient_partner",
) -> DataFrame:
    """Add a table to one share under its own name and to another under an alias, then read both."""
    registry = Registry(open_schema_with_inputs(spark, input_dir, schema_name, [table]))
    shared_dfs = []
    for share, name in (("open", table), ("partner", alias)):
        recipient = registry.offer(share, recipient_name, SharedObject(table, name))
        shared_dfs.append(
            recipient.read(share, name).select(F.lit(name).alias("object_name"), "*")
        )
    with must_be_refused():
        Recipient(registry, f"not_{recipient_name}").read("open", table)
    return union_by_name(shared_dfs)


def share_table_aliases(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    suffix: str = "_partner",
    hidden_columns: tuple[str, ...] = ("location", "budget"),
    share: str = "partner",
    recipient_name: str = "recipient_partner",
) -> DataFrame:
    """Share the six ad tables individually under aliases, and profile them as the recipient.

    Unlike sharing a schema, this does not expose tables created later. Hidden columns appear in
    the profile with a null count equal to the row count.
    """
    schema = open_schema_with_inputs(spark, input_dir, schema_name, AD_TABLES)
    hidden_by_table = {
        name: tuple(c for c in hidden_columns if c in COLUMNS[name])
        for name in AD_TABLES
    }
    objects = [
        SharedObject(name, name + suffix, hidden_columns=hidden_by_table[name])
        for name in AD_TABLES
    ]
    dfs_by_object = (
        Registry(schema).offer(share, recipient_name, *objects).read_all(share)
    )
    return union_by_name(
        profile_columns(shared_object.alias, df)
        for shared_object, df in dfs_by_object.items()
    )


def share_campaign_slice(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    campaign_id: str = "CAMP032",
    alias: str = "campaign_raw_camp032",
    share: str = "partner",
    recipient_name: str = "recipient_partner",
) -> DataFrame:
    """Share one campaign's fact rows under an alias, and read them as the recipient."""
    schema = open_schema_with_inputs(spark, input_dir, schema_name, STAR_TABLES)
    get_or_create_fact_table(schema)
    shared_object = SharedObject(FACT_TABLE, alias, campaign_id, with_history=True)
    return (
        Registry(schema).offer(share, recipient_name, shared_object).read(share, alias)
    )


def share_campaign_year_slice(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    campaign_id: str = "CAMP032",
    year_like: str = "2024",
    alias: str = "campaign_raw_camp032_2024",
    share: str = "open",
    recipient_name: str = "recipient_open",
) -> DataFrame:
    """Share one campaign's fact rows for years matching ``year_like``, and read them."""
    schema = open_schema_with_inputs(spark, input_dir, schema_name, STAR_TABLES)
    get_or_create_fact_table(schema)
    shared_object = SharedObject(
        FACT_TABLE, alias, campaign_id, year_like, with_history=True
    )
    return (
        Registry(schema).offer(share, recipient_name, shared_object).read(share, alias)
    )


def share_kpi_slice(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    campaign_id: str = "CAMP001",
    alias: str = "campaign_kpis_camp001",
    share: str = "partner",
    recipient_name: str = "recipient_partner",
) -> DataFrame:
    """Share one campaign's row of the KPI table without history, and read it."""
    schema = open_schema_with_inputs(spark, input_dir, schema_name, STAR_TABLES)
    sync_kpi_table(schema)
    shared_object = SharedObject(KPI_TABLE, alias, campaign_id)
    recipient = Registry(schema).offer(share, recipient_name, shared_object)
    with must_be_refused():
        recipient.read(share, alias, version=0)
    return recipient.read(share, alias)


def share_whole_schema(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    share: str = "partner",
    recipient_name: str = "recipient_partner",
) -> DataFrame:
    """Share a partially loaded schema, and show that the recipient can read tables added later."""
    inputs = open_inputs(spark, input_dir)
    schema = Schema.open(spark, schema_name)
    load_tables(inputs, schema, ("campaigns", "ads", "viewers"))
    recipient = Registry(schema).offer(
        share, recipient_name, SharedObject(WHOLE_SCHEMA)
    )

    def summarize_shared_tables(read_number: int) -> list[DataFrame]:
        return [
            row_count(
                df, read_number=read_number, table_name=shared_object.alias
            ).withColumn("column_count", F.lit(len(df.columns)))
            for shared_object, df in recipient.read_all(share).items()
        ]

    initial_summaries = summarize_shared_tables(1)
    load_tables(inputs, schema, ("exposures", "conversions", "attributions"))
    return union_by_name([*initial_summaries, *summarize_shared_tables(2)])


def share_view(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    shared_at: datetime = datetime(2024, 6, 1),
    share: str = "delivery",
    recipient_name: str = "recipient_open",
) -> DataFrame:
    """Share a daily delivery view that omits viewer IDs and reflects updates to its base table.

    When the view is shared, the base table contains only rows received before ``shared_at``. The
    remaining rows are then appended and become visible to the recipient without changing the share.
    """
    schema = open_schema_with_inputs(spark, input_dir, schema_name, STAR_TABLES)
    star = StarSchema.of(schema)
    before_cutoff = F.col("received_at") < instant(shared_at)
    base_table = "campaign_delivery_base"
    view = "campaign_daily_delivery"
    schema.save(
        base_table,
        star.over(star.exposures.filter(before_cutoff)).facts(),
        version=0,
        ends_history=True,
    )
    schema.define_view(
        view, DAILY_DELIVERY_VIEW.format(facts=schema.qualified(base_table))
    )
    recipient = Registry(schema).offer(share, recipient_name, SharedObject(view))
    schema.append(
        base_table, star.over(star.exposures.filter(~before_cutoff)).facts(), version=1
    )
    with must_be_refused():
        recipient.read(share, base_table)
    return recipient.read(share, view)


def _ensure_registry_with_shares(
    spark: SparkSession, input_dir: str, schema_name: str | None
) -> Registry:
    registry = Registry(Schema.open(spark, schema_name))
    if not registry.share_names():
        share_setup(spark, input_dir, schema_name=registry.schema.name)
    return registry

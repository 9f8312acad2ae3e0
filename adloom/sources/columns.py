"""Declared schemas for all input tables. Timestamps are timezone-naive UTC."""

from __future__ import annotations

from collections.abc import Mapping

COLUMNS: dict[str, dict[str, str]] = {
    "campaigns": {
        "campaign_id": "string",
        "advertiser": "string",
        "start_date": "timestamp_ntz",
        "end_date": "timestamp_ntz",
        "budget": "bigint",
    },
    "ads": {
        "ad_id": "string",
        "campaign_id": "string",
        "ad_format": "string",
        "ad_duration": "bigint",
    },
    "viewers": {
        "viewer_id": "string",
        "age": "bigint",
        "gender": "string",
        "location": "string",
    },
    "exposures": {
        "exposure_id": "string",
        "ad_id": "string",
        "viewer_id": "string",
        "timestamp": "timestamp_ntz",
        "device_type": "string",
        "content": "string",
        "received_at": "timestamp_ntz",
    },
    "conversions": {
        "conversion_id": "string",
        "viewer_id": "string",
        "conversion_type": "string",
        "timestamp": "timestamp_ntz",
        "value": "double",
        "received_at": "timestamp_ntz",
    },
    "attributions": {
        "attribution_id": "string",
        "conversion_id": "string",
        "exposure_id": "string",
        "attribution_model": "string",
        "attribution_weight": "double",
    },
    "exposure_changes": {
        "change_id": "bigint",
        "commit_version": "bigint",
        "committed_at": "timestamp_ntz",
        "change_type": "string",
        "exposure_id": "string",
        "ad_id": "string",
        "viewer_id": "string",
        "timestamp": "timestamp_ntz",
        "device_type": "string",
        "content": "string",
    },
    "viewer_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_type": "string",
        "viewer_id": "string",
        "age": "bigint",
        "gender": "string",
        "location": "string",
    },
    "share_objects": {
        "object_id": "bigint",
        "share_name": "string",
        "object_name": "string",
        "source_table": "string",
        "campaign_id": "string",
        "year_like": "string",
        "with_history": "boolean",
        "hidden_columns": "array<string>",
        "added_at": "timestamp_ntz",
        "removed_at": "timestamp_ntz",
    },
    "share_grants": {
        "grant_id": "bigint",
        "share_name": "string",
        "recipient_name": "string",
        "granted_at": "timestamp_ntz",
        "revoked_at": "timestamp_ntz",
    },
    "share_requests": {
        "request_id": "bigint",
        "recipient_name": "string",
        "object_id": "bigint",
        "requested_at": "timestamp_ntz",
        "filter_campaign_id": "string",
        "filter_year": "int",
        "as_of_version": "bigint",
    },
}

AD_TABLES = ("campaigns", "ads", "viewers", "exposures", "conversions", "attributions")

# Foreign keys as (child table, parent table) pairs. The child references the parent's ID column.
REFERENCES = (
    ("ads", "campaigns"),
    ("exposures", "ads"),
    ("exposures", "viewers"),
    ("conversions", "viewers"),
    ("attributions", "conversions"),
    ("attributions", "exposures"),
)

# Expected values for categorical columns, and the plausible age range.
AD_FORMATS = ("pre-roll", "mid-roll", "banner")
AD_DURATIONS = (15, 30, 60)
GENDERS = ("M", "F", "Other")
DEVICE_TYPES = ("mobile", "tablet", "smart_tv", "desktop")
CONVERSION_TYPES = ("subscription", "app_install", "content_view")
ATTRIBUTION_MODELS = ("last_touch", "first_touch", "linear", "time_decay")
AGE_RANGE = (18, 80)


def id_column(table: str) -> str:
    """Return the name of the table's primary key column."""
    return next(iter(COLUMNS[table]))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())

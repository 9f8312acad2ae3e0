"""Synthetic advertising tables of any size, for demos and load tests.

Every table is a projection of ``spark.range``. IDs are sequential from 1, so foreign keys can be
sampled as random integers without a join, and generation never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.draws import UniformSampler, format_padded_id
from adloom.functions.time import instant
from adloom.sources import columns
from adloom.sources.columns import COLUMNS, REFERENCES, id_column

# ID prefix and padding width for each table.
ID_FORMATS = {
    "campaigns": ("CAMP", 3),
    "ads": ("AD", 4),
    "viewers": ("VIEW", 5),
    "exposures": ("EXP", 6),
    "conversions": ("CONV", 6),
    "attributions": ("ATTR", 6),
}

# Allowed values for each generated column; ranges are inclusive.
TIME_RANGE = (datetime(2024, 1, 1), datetime(2024, 8, 24))
NUMBER_RANGES = {
    "budget": (10_000, 1_000_000),
    "age": columns.AGE_RANGE,
    "value": (0, 100),
    "attribution_weight": (0, 1),
}
CHOICES = {
    "ad_format": columns.AD_FORMATS,
    "ad_duration": columns.AD_DURATIONS,
    "gender": columns.GENDERS,
    "device_type": columns.DEVICE_TYPES,
    "conversion_type": columns.CONVERSION_TYPES,
    "attribution_model": columns.ATTRIBUTION_MODELS,
}

# Fake company names, towns and titles are built by sampling one word from each line.
PHRASES = {
    "advertiser": (
        "Amber Birch Cobalt Dune Ember Flint Granite Harbor Indigo Juniper Kestrel Lantern",
        "Apparel Coffee Electric Foods Freight Games Health Motors Outdoor Software Travel",
        "Company Group Partners Works Holdings Limited",
    ),
    "location": (
        "North South East West Upper Lower New Old Port Lake Mount Fort",
        "Alder Bramble Clover Dove Elm Fern Gorse Heather Ivy Larch Maple Otter Pine Rowan",
        "Bay Bridge Creek Crossing Falls Field Grove Haven Hill Mills Springs Valley",
    ),
    "content": (
        "Chasing Exploring Finding Inside Beyond Saving Building Crossing Meeting Remembering",
        "Ancient Bright Distant Frozen Golden Hidden Little Lost Quiet Restless Secret Wild",
        "Cities Champions Gardens Islands Kitchens Machines Mountains Oceans Rivers Stars",
    ),
}

_TABLE_BY_ID_COLUMN = {id_column(table): table for table in ID_FORMATS}


@dataclass(frozen=True)
class TableSizes:
    """Row counts per table. There is one attribution per conversion."""

    campaigns: int = 100
    ads: int = 500
    viewers: int = 100_000
    exposures: int = 50_000
    conversions: int = 5_000

    def of(self, table: str) -> int:
        """Return the row count for ``table``."""
        return getattr(self, "conversions" if table == "attributions" else table)


def generate_table(
    spark: SparkSession, table: str, sizes: TableSizes = TableSizes(), seed: int = 42
) -> DataFrame:
    """Generate one of the six advertising tables, deterministically for a given seed and sizes."""
    if sizes.of(table) < 0:
        raise ValueError(f"cannot generate {sizes.of(table)} {table}")
    for child, parent in REFERENCES:
        if child == table and sizes.of(child) > 0 and sizes.of(parent) < 1:
            raise ValueError(
                f"{child} refer to {parent}, so these need at least one row"
            )
    sampler = UniformSampler(seed, table, F.col("id"))
    return spark.range(1, sizes.of(table) + 1).select(
        *(
            _generate_random_column(sampler, name, data_type, sizes)
            .cast(data_type)
            .alias(name)
            for name, data_type in _generated_columns(table)
        )
    )


def audit_generated_table(table: str, df: DataFrame, sizes: TableSizes) -> DataFrame:
    """Return a one-row summary of a generated table's row count, IDs and invalid rows.

    A table of n rows with n distinct IDs in 1..n contains every ID in that range, so a foreign key
    is valid exactly when its number is within the parent's row count. No join is needed.
    """
    key_column = id_column(table)
    is_valid = reduce(
        and_,
        (
            _is_valid_value(name, data_type, sizes)
            for name, data_type in _generated_columns(table)
        ),
    )
    id_counts_df = df.groupBy(key_column).agg(
        F.count("*").alias("copies"),
        F.count_if(~is_valid.eqNullSafe(True)).alias("bad"),
    )
    return id_counts_df.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("row_count"),
        F.count(key_column).alias("distinct_ids"),
        format_padded_id(*ID_FORMATS[table], F.max(_parse_id_number(key_column))).alias(
            "last_id"
        ),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad_rows"),
    )


def _generated_columns(table: str) -> list[tuple[str, str]]:
    return [
        (name, data_type)
        for name, data_type in COLUMNS[table].items()
        if name != "received_at"
    ]


def _generate_random_column(
    sampler: UniformSampler, name: str, data_type: str, sizes: TableSizes
) -> Column:
    if name in _TABLE_BY_ID_COLUMN:
        target_table = _TABLE_BY_ID_COLUMN[name]
        is_sequential = target_table == sampler.table or (
            sampler.table,
            target_table,
        ) == ("attributions", "conversions")
        id_number = (
            sampler.number
            if is_sequential
            else sampler.integer(name, 1, sizes.of(target_table))
        )
        return format_padded_id(*ID_FORMATS[target_table], id_number)
    if name in CHOICES:
        return sampler.choice(name, CHOICES[name])
    if name in PHRASES:
        return sampler.phrase(name, [line.split() for line in PHRASES[name]])
    if data_type == "timestamp_ntz":
        return sampler.second(name, *TIME_RANGE)
    sample_number = sampler.real if data_type == "double" else sampler.integer
    return sample_number(name, *NUMBER_RANGES[name])


def _parse_id_number(name: str) -> Column:
    prefix, _ = ID_FORMATS[_TABLE_BY_ID_COLUMN[name]]
    return F.substr(name, F.lit(len(prefix) + 1)).try_cast("bigint")


def _is_valid_value(name: str, data_type: str, sizes: TableSizes) -> Column:
    value = F.col(name)
    if name in _TABLE_BY_ID_COLUMN:
        target_table = _TABLE_BY_ID_COLUMN[name]
        id_number = _parse_id_number(name)
        is_well_formed = value == format_padded_id(*ID_FORMATS[target_table], id_number)
        return is_well_formed & id_number.between(1, sizes.of(target_table))
    if name in CHOICES:
        return value.isin(*CHOICES[name])
    if name in PHRASES:
        return F.trim(value) != ""
    if data_type == "timestamp_ntz":
        return value.between(*map(instant, TIME_RANGE))
    return value.between(*NUMBER_RANGES[name])

"""Helpers for building small input tables. All data, including malformed text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from adloom.operators.star import StarSchema
from adloom.session import create_literal_df
from adloom.sources.columns import COLUMNS, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "null",
    "News",
    " news ",
    "NEWS",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "tab\there",
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "\n",
    "#hash",
    "\ufeffmark",
    "Caf\u00e9",
    "Cafe\u0301",
    "\U0001f4fa show",
    "\uff5e wave",
    "long " * 1500,
)

NEW_YEAR = datetime(2024, 1, 1)
NEW_YEARS_EVE = NEW_YEAR - timedelta(microseconds=1)

# A year boundary, New York's DST gap and overlap, and the cutoff dates used by some jobs.
_BOUNDARY_TIMESTAMPS = (
    NEW_YEAR,
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 6, 1),
    datetime(2024, 7, 1),
)
_OFFSETS_SECONDS = (
    0,
    0,
    0,
    1,
    1800,
    1801,
    3600,
    86_400,
    3 * 86_400,
    7 * 86_400,
    7 * 86_400 + 1,
    14 * 86_400,
)


def _pad_with_nulls(table: str, rows) -> list[tuple]:
    return [(*row, *[None] * (len(COLUMNS[table]) - len(row))) for row in rows]


def make_df(spark: SparkSession, table: str, rows) -> DataFrame:
    """Build a DataFrame with the table's declared schema, padding short rows with nulls."""
    return create_literal_df(
        spark, _pad_with_nulls(table, rows), to_ddl(COLUMNS[table])
    )


def make_small_star(spark: SparkSession, exposures=()) -> StarSchema:
    """Build a star schema from the exposures, three ads and viewers named by age (V0's is null)."""
    viewers = [("V20", 20), ("V40", 40), ("V60", 60), ("V0",)]
    campaigns = [
        (f"C{number}", "Acme", None, None, number * 1000) for number in (1, 2, 3)
    ]
    return StarSchema(
        make_df(spark, "exposures", exposures),
        make_df(spark, "viewers", viewers),
        make_df(
            spark,
            "ads",
            [("A1", "C1", "banner", 15), ("A2", "C2", "pre-roll", 30), ("A0",)],
        ),
        make_df(spark, "campaigns", campaigns),
    )


def write(folder: Path, **tables) -> str:
    """Write every declared table to the folder as Parquet. Unspecified tables are empty."""
    for name, columns in COLUMNS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()
        )
        rows = _pad_with_nulls(name, tables.get(name, []))
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_tables(
    seed: int, versions=(0, 1, 2, 3, 6, 9)
) -> dict[str, list[tuple]]:
    """Generate all eleven tables with valid keys and edge-case values in the other columns."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def random_timestamp() -> datetime:
        offset = timedelta(
            seconds=pick(*_OFFSETS_SECONDS), microseconds=pick(0, 0, 0, 0, 1, 999_999)
        )
        return pick(*_BOUNDARY_TIMESTAMPS) + pick(1, -1) * offset

    def random_event_times() -> tuple[datetime | None, datetime]:
        event_time = random_timestamp()
        delay = timedelta(
            seconds=pick(0, 5, 5, 5, 86_400, 86_401, -86_400, -86_401, 400_000)
        )
        return pick(*[event_time] * 12, None), event_time + delay

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 6) + [rows[0]] * 5
        rng.shuffle(rows)
        return rows

    def september(day: int) -> datetime:
        return datetime(2024, 9, day, 2)

    def random_profile() -> tuple:
        age = pick(None, 0, 18, 29, 30, 44, 45, 60, 80, 81, 999)
        return age, pick("M", "F", "f", "", None), pick("Elm", " Elm", "", None)

    edge_case_ids = ["CAMP032 ", "camp032", "007", "", "a/b=c%41+d", "é", "null"]
    campaign_ids = ["CAMP001", "CAMP032", *edge_case_ids]
    formats = [
        "pre-roll",
        "pre-roll",
        "mid-roll",
        "banner",
        "banner",
        "unknown",
        "a>b",
        "",
        None,
    ]
    patterns = ["2024", "202_", "%", "%3", "", "20.4", "2024\\", "\\2024", "202"]
    hidden_columns = [
        [],
        ["age"],
        ["viewer_id", "budget"],
        ["AGE", None],
        ["viewer_id", "gender"],
    ]
    ad_ids = [f"AD{number}" for number in range(24)]
    viewer_ids = ["", " ", *(f"VIEW{number}" for number in range(90, 118))]
    exposure_ids = [f"EXP{number}" for number in range(800, 1300)]
    conversion_ids = [f"CONV{number}" for number in range(130)]
    shares = ["a", "b", "B", "c", "unheld"]
    recipients = ["ann", "Ann", "12", "", "x/y z", "idle"]

    def random_viewer_id() -> str | None:
        return pick(*viewer_ids, *["VIEW100"] * 15, "view100", "GONE", None)

    def random_exposure_fields() -> tuple:
        device = pick(
            "mobile", "mobile", "tablet", "smart_tv", "desktop", "Mobile", None
        )
        event_time, received_time = random_event_times()
        ad_id = pick(*ad_ids, "AD404", None)
        return (
            ad_id,
            random_viewer_id(),
            event_time,
            device,
            pick(*EDGE_CASE_STRINGS),
            received_time,
        )

    def make_conversion(conversion_id: str) -> tuple:
        event_time, received_time = random_event_times()
        event_type = pick("subscription", "App", None)
        value = pick(None, 0.0, -7.5, 12.25, 99.0, 4e4)
        return (
            conversion_id,
            pick(random_viewer_id(), "VIEW101"),
            event_type,
            event_time,
            value,
            received_time,
        )

    def make_exposure_change(change_id: int) -> tuple:
        version = pick(*versions)
        operation = pick("insert", "update", "update", "delete", "DELETE")
        target_id = pick(
            *exposure_ids[:40], *[exposure_ids[0]] * 8, "NEW1", "NEW2", "NEW3"
        )
        unchanged = next(
            (row[1:6] for row in exposures if row[0] == target_id),
            random_exposure_fields()[:5],
        )
        row = (
            ()
            if operation == "delete"
            else pick(
                random_exposure_fields()[:5], unchanged, (*unchanged[:4], "edited")
            )
        )
        return (
            change_id,
            version,
            september(10 + version + pick(0, 0, 1)),
            operation,
            target_id,
            *row,
        )

    def make_viewer_change(change_id: int) -> tuple:
        operation = pick("insert", "update", "update", "delete", "Delete")
        row = (
            ()
            if operation == "delete"
            else pick(random_profile(), (30, "F", "Elm"), (None, None, None))
        )
        return (
            change_id,
            random_timestamp(),
            operation,
            random_viewer_id() or "VIEW100",
            *row,
        )

    def make_share_object(object_id: int) -> tuple:
        return (
            object_id,
            pick(*shares),
            pick("one", "two"),
            pick(
                *["campaign_raw"] * 6,
                "*",
                "campaign_kpis",
                "viewers",
                "Campaign_Raw",
                "nothing",
            ),
            pick(*campaign_ids, "CAMP032", None, None, "CAMP999"),
            pick(None, None, None, *patterns),
            pick(True, False),
            pick(None, *hidden_columns),
            september(pick(1, 5, 10)),
            pick(None, None, september(10), september(20)),
        )

    exposures = [
        (exposure_id, *random_exposure_fields()) for exposure_id in exposure_ids
    ]
    return {
        "campaigns": [
            (
                campaign_id,
                pick("Acme", "acme", "", None),
                pick(random_timestamp(), _BOUNDARY_TIMESTAMPS[0], None),
                pick(
                    random_timestamp(),
                    _BOUNDARY_TIMESTAMPS[4],
                    _BOUNDARY_TIMESTAMPS[4],
                    None,
                ),
                pick(None, 0, 5000, 5000, 70_000),
            )
            for campaign_id in [*campaign_ids, "IDLE"]
        ],
        "ads": [
            (
                ad_id,
                [*campaign_ids, "CAMP032", "CAMP999", None][number % 12],
                pick(*formats),
                pick(15, 15, 30, 60, 45, None),
            )
            for number, ad_id in enumerate(ad_ids)
        ],
        "viewers": [
            (viewer_id, *random_profile()) for viewer_id in [*viewer_ids, "UNSEEN"]
        ],
        "exposures": with_duplicates(exposures),
        "conversions": with_duplicates(
            [make_conversion(conversion_id) for conversion_id in conversion_ids]
        ),
        "attributions": [
            (
                f"ATTR{number}",
                pick(*conversion_ids, "CONV404"),
                pick(*exposure_ids[:60], "EXP404", None),
                pick("linear", "last_touch", "Linear", None),
                pick(None, 0.0, 0.5, 0.5, 1.0, 1.0, 1.5, -0.5),
            )
            for number in range(300)
        ],
        "exposure_changes": with_duplicates(
            [make_exposure_change(number) for number in range(-5, 150)]
        ),
        "viewer_changes": with_duplicates(
            [make_viewer_change(number) for number in range(-5, 90)]
        ),
        "share_objects": [make_share_object(number) for number in range(60)],
        "share_grants": [
            (
                number,
                pick(*shares[:4]),
                pick(*recipients[:5]),
                september(pick(1, 5)),
                pick(None, september(15)),
            )
            for number in range(20)
        ],
        "share_requests": [
            (
                number,
                pick(*recipients, "ANN", None),
                pick(*range(62), None),
                september(pick(1, 4, 5, 10, 15, 20, 25)),
                pick(None, None, "CAMP032", "", "CAMP999"),
                pick(None, None, 2023, 2024),
                pick(None, None, -1, 0, 2, 5, 99),
            )
            for number in range(300)
        ],
    }

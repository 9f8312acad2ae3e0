"""Locate input tables and copy them into a schema or register them in place."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from adloom.session import run_concurrently
from adloom.sources.catalog import Schema
from adloom.sources.columns import AD_TABLES, COLUMNS
from adloom.sources.files import InputFolder, TableSource

SCHEMA_PREFIX = "schema:"


def open_inputs(spark: SparkSession, input_dir: str) -> InputFolder | Schema:
    """Open a directory of Parquet tables, or a schema if ``input_dir`` is ``schema:NAME``."""
    if str(input_dir).startswith(SCHEMA_PREFIX):
        return Schema(spark, input_dir.removeprefix(SCHEMA_PREFIX))
    return InputFolder(spark, input_dir)


def read_saved_or_input(schema: Schema, inputs: TableSource, name: str) -> DataFrame:
    """Read a table from the schema if it exists there, otherwise from the inputs."""
    return (schema if schema.exists(name) else inputs).table(name)


def load_tables(
    inputs: TableSource, schema: Schema, table_names: Iterable[str] = AD_TABLES
) -> None:
    """Copy tables into the schema, overwriting earlier loads. A type mismatch prevents all writes."""
    table_names = list(table_names)
    if isinstance(inputs, InputFolder):
        run_concurrently(schema.spark, inputs.verify, table_names)
    run_concurrently(
        schema.spark, lambda name: schema.save(name, inputs.table(name)), table_names
    )


def open_schema_with_inputs(
    spark: SparkSession,
    input_dir: str,
    schema_name: str | None,
    table_names: Iterable[str],
) -> Schema:
    """Open a schema and make the named tables readable from it.

    Tables already loaded into the schema are used as is. The rest are read in place from
    ``input_dir``, so read-only jobs do not need to copy them first.
    """
    inputs = open_inputs(spark, input_dir)
    schema = Schema.open(spark, schema_name)

    def register_table(name: str) -> None:
        if isinstance(inputs, Schema):
            if not schema.exists(name):
                schema.define_view(name, f"SELECT * FROM {inputs.qualified(name)}")
            return
        storage = schema.definition(name).storage
        path = inputs.path(name)
        if not schema.exists(name) or (
            storage and storage.attached and storage.location != path
        ):
            inputs.verify(name)
            schema.attach(name, path, COLUMNS[name])

    run_concurrently(spark, register_table, table_names)
    return schema

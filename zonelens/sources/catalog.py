"""Read the saved domain catalog and register stored tables in the Spark catalog."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from zonelens import files
from zonelens.errors import InputError
from zonelens.operators.catalog import VALUE_COLUMNS, to_catalog_schema
from zonelens.operators.ordering import add_row_numbers
from zonelens.sources.stored import StoredTable, read_stored, require_parts
from zonelens.sources.tables import read_table, require_columns


def read_catalog_rows(
    spark: SparkSession, data_dir: str, catalog_path: str | None = None
) -> DataFrame:
    """Read `catalog_rows`, or the same columns from the published catalog at `catalog_path` if given.

    A wide catalog has no `row_no`, so its rows are numbered in domain order.
    """
    if not catalog_path:
        return read_table(spark, data_dir, "catalog_rows")
    catalog_df = read_stored(spark, str(catalog_path))
    require_columns(catalog_df, VALUE_COLUMNS, f"The catalog at {catalog_path}")
    if "row_no" not in catalog_df.columns:
        catalog_df = add_row_numbers(
            to_catalog_schema(catalog_df), ["domain"], "row_no"
        )
    return catalog_df.select("row_no", *VALUE_COLUMNS)


def publish_table(table: StoredTable, name: str) -> DataFrame:
    """Register a stored Parquet table's current data as `name` in the session catalog, and return it.

    The table is external, so replacing it deletes no files. Raises `InputError` if `name` already refers to
    anything other than an external table.
    """
    spark = table.spark
    if spark.catalog.tableExists(_validate_identifier(name)):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise InputError(f"{name} already names a view or a managed table")
        spark.sql(f"DROP TABLE {name}")
    part_names = [part.rpartition("/")[2] for part in require_parts(spark, table.path)]
    location = files.names_to_glob(files.qualify_path(spark, table.path), part_names)
    return spark.catalog.createTable(name, location, "parquet", table.schema)


def publish_view(
    spark: SparkSession, name: str, table_name: str, order_by: str
) -> None:
    """Create or replace a permanent view of a published table, sorted by `order_by`."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {_validate_identifier(name)} AS SELECT * FROM {_validate_identifier(table_name)} ORDER BY {order_by}"
    )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
        raise InputError(f"{name!r} is not a table name")
    return name

"""Catalog export and maintenance jobs.

Given `catalog_path`, a job reads the table that `domain_catalog_build` or `catalog_rollover` stored there; by default
it reads `catalog_rows` from the data directory.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from zonelens.functions import names
from zonelens.lineage import checkpoint, write_with_observation
from zonelens.operators import catalog
from zonelens.operators.domain_list import get_listed_domains
from zonelens.operators.registrations import TRACKED_FIELDS, get_latest_fields
from zonelens.sources.catalog import read_catalog_rows
from zonelens.sources.formats import CSV, PLAIN_QUOTED_CSV
from zonelens.sources.stored import OutputStore, read_stored
from zonelens.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_catalog(
    spark: SparkSession, data_dir: str, catalog_path: str | None
) -> DataFrame:
    """Read the catalog with all of its columns."""
    return (
        read_stored(spark, str(catalog_path))
        if catalog_path
        else read_table(spark, data_dir, "catalog_rows")
    )


def filter_options(
    spark: SparkSession, data_dir: str, catalog_path: str | None = None
) -> DataFrame:
    """List the available values for each export filter, in sorted order."""
    return catalog.get_filter_options(_read_catalog(spark, data_dir, catalog_path))


def facet_site_counts(
    spark: SparkSession, data_dir: str, catalog_path: str | None = None
) -> DataFrame:
    """Precompute row and site counts for every combination of export filters with at least one match."""
    return catalog.count_facets(_read_catalog(spark, data_dir, catalog_path))


def filtered_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog_path: str | None = None,
    tld: str | None = None,
    registrar_name: str | None = None,
    registrar_country: str | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """Export the rows matching all given filters, with their site counts per TLD, to the CSV `export_<time>_<id>`.

    Filter values are compared as literals and never interpolated into SQL. Nothing is written if no rows match.
    """
    filters = {
        "tld": tld,
        "registrar_name": registrar_name,
        "registrar_country": registrar_country,
    }
    filtered_rows = catalog.apply_filters(
        _read_catalog(spark, data_dir, catalog_path), filters, ignore_case
    )
    filtered_rows, row_count = write_with_observation(
        checkpoint, filtered_rows, count("*")
    )
    rows = catalog.with_site_counts(filtered_rows)
    if not row_count:
        log.warning("No rows match %s; nothing is exported", filters)
    else:
        name = (
            f"export_{datetime.now(timezone.utc):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
        )
        path = OutputStore(spark, out_dir).path(name)
        CSV.write(rows, path)
        log.info("Exported to %s", path)
    return rows


def catalog_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_batch_end: int = 1_000,
    catalog_path: str | None = None,
) -> DataFrame:
    """Write the catalog to the fully quoted CSV `catalog_csv` and read it back as a downstream stage would.

    Rows with `row_no` up to `first_batch_end` overwrite existing output and the rest are appended. Empty values are
    read back as null. The job fails if the output row count differs from the catalog's.
    """
    rows = read_catalog_rows(spark, data_dir, catalog_path)
    table = OutputStore(spark, out_dir).table(
        "catalog_csv", rows.schema, PLAIN_QUOTED_CSV
    )
    table.replace(rows.filter(col("row_no") <= first_batch_end))
    table.append(rows.filter(col("row_no") > first_batch_end))
    expected_count = rows.count()
    actual_count = table.read().count()
    if actual_count != expected_count:
        raise OSError(
            f"Wrote {expected_count} rows to {table.path} but read {actual_count}"
        )
    return table.read()


def domain_table_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog_path: str | None = None,
) -> DataFrame:
    """Append listed domains that are missing from `domain_table`, seeding it from the catalog on the first run."""
    table = OutputStore(spark, out_dir).table(
        "domain_table", "domain string, tld string, origin string, source_no bigint"
    )
    if not table.exists():
        catalog_domains = catalog.get_first_rows(
            read_catalog_rows(spark, data_dir, catalog_path), "tld"
        )
        table.replace(
            catalog_domains.withColumnRenamed("row_no", "source_no").withColumn(
                "origin", lit("existing")
            )
        )
    listed_domains = get_listed_domains(
        read_table(spark, data_dir, "domain_lines")
    ).withColumnRenamed("line_no", "source_no")
    table.append_new(
        listed_domains.withColumns(
            {"tld": names.tld("domain"), "origin": lit("appended")}
        ),
        "domain",
    )
    return table.read()


def catalog_compact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog_path: str | None = None,
) -> DataFrame:
    """Write the latest completed row for each domain to `compacted_catalog`."""
    compacted = catalog.compact_catalog(
        read_catalog_rows(spark, data_dir, catalog_path)
    )
    return OutputStore(spark, out_dir).store("compacted_catalog", compacted)


def catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog_path: str | None = None,
) -> DataFrame:
    """Upsert current registry data into `registry_facts`, seeding it from the latest catalog rows on the first run.

    The result is written alongside the existing table, so an interrupted run leaves either version intact.
    """
    schema = ", ".join(
        f"{column} string" for column in ("domain", *TRACKED_FIELDS, "action")
    )
    table = OutputStore(spark, out_dir).table("registry_facts", schema)
    if not table.exists():
        catalog_rows = read_catalog_rows(spark, data_dir, catalog_path)
        table.replace(
            catalog.get_last_rows(catalog_rows, *TRACKED_FIELDS).drop("row_no")
        )
    updates = get_latest_fields(
        read_table(spark, data_dir, "rdap_responses"), **TRACKED_FIELDS
    )
    table.replace(catalog.merge(table.read(), updates, list(TRACKED_FIELDS)))
    return table.read()

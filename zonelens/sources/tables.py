"""Schemas and readers for the input tables: domain lists and collector observation logs.

A data directory holds each table as `<name>.parquet`, either a single file or a directory, or as a stored table
`<name>` written by a job. Timestamps are timezone-naive UTC. In the observation logs, rows with the same value in
the first column are duplicates of one observation.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from zonelens import files
from zonelens.errors import InputError
from zonelens.sources.stored import to_struct_type, list_current_parts

_RULE_RESULTS_TYPE = "array<struct<rule_id: string, impact: string, tags: array<string>, node_count: int>>"

SCHEMAS = {
    "list_archives": "archive_id bigint, fetched_at timestamp_ntz, file_name string, content binary",
    "domain_lines": "line_no bigint, line string",
    "registry_bootstrap": "fetch_id bigint, fetched_at timestamp_ntz, body string",
    "csv_files": "file_id bigint, file_name string, content string",
    "catalog_rows": """
        row_no bigint, domain string, tld string, status string, registration_date string, registrar_name string,
        registrar_country string, nameservers string, delegation_signed string, subdomain_count string,
        nslookupa string, nslookupmx string, nslookuptxt string, pages_count string""",
    "rdap_responses": """
        request_id bigint, requested_at timestamp_ntz, domain string, registry string, http_status int,
        elapsed_ms int, body string, error string""",
    "dns_lookups": """
        lookup_id bigint, looked_up_at timestamp_ntz, query_name string, query_type string, stdout string,
        error string""",
    "subdomain_runs": "run_id bigint, ran_at timestamp_ntz, domain string, tool string, exit_code int, stdout string",
    "spider_logs": "run_id bigint, ran_at timestamp_ntz, domain string, timed_out boolean, log_text string",
    "page_links": "link_id bigint, fetched_at timestamp_ntz, domain string, page_url string, href string",
    "page_snapshots": "snapshot_id bigint, fetched_at timestamp_ntz, domain string, url string, html string",
    "site_mirrors": "snapshot_id bigint, fetched_at timestamp_ntz, domain string, url string, html string",
    "a11y_attempts": f"""
        attempt_id bigint, started_at timestamp_ntz, scan_id bigint, domain string, attempt_no int,
        result struct<passes: {_RULE_RESULTS_TYPE}, violations: {_RULE_RESULTS_TYPE}, incomplete: {_RULE_RESULTS_TYPE}>,
        error string""",
    "pages": "page_id bigint, url string, html string",
}

# The event-time column of each log used to build the catalog.
OBSERVED_AT_COLUMNS = {
    "rdap_responses": "requested_at",
    "dns_lookups": "looked_up_at",
    "subdomain_runs": "ran_at",
    "spider_logs": "ran_at",
    "a11y_attempts": "started_at",
}
PAGE_STORES = ("page_snapshots", "site_mirrors")

# These tables are expensive to parse. A table with few files may have fewer input splits than cores, so it is
# repartitioned, unless it is too small to justify a shuffle or large enough to use all cores anyway.
_DOCUMENT_TABLES = (
    "rdap_responses",
    "dns_lookups",
    "subdomain_runs",
    "spider_logs",
    "page_snapshots",
    "site_mirrors",
    "a11y_attempts",
)
_REPARTITION_MIN_BYTES = 256 << 10
_REPARTITION_MAX_BYTES_PER_CORE = 64 << 20


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without repartitioning. For jobs that don't parse its documents."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        *_table_paths(spark, data_dir, name)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, repartitioning if needed to parse its documents on all cores."""
    df = scan_table(spark, data_dir, name)
    return (
        repartition_for_parallelism(df, _table_paths(spark, data_dir, name))
        if name in _DOCUMENT_TABLES
        else df
    )


def repartition_for_parallelism(df: DataFrame, paths: list[str]) -> DataFrame:
    """Repartition `df` by its first column if its source files in `paths` would otherwise leave cores idle."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    file_count, total_bytes = map(
        sum, zip(*(files.get_file_count_and_size(spark, path) for path in paths))
    )
    if (
        file_count < cores
        and _REPARTITION_MIN_BYTES
        <= total_bytes
        <= cores * _REPARTITION_MAX_BYTES_PER_CORE
    ):
        return df.repartition(cores, df[0])
    return df


def read_as_of(
    spark: SparkSession, data_dir: str, name: str, cutoff: str | None
) -> DataFrame:
    """Like `read_table`, but filter logs to rows before `cutoff`, an optional UTC time like '2025-03-15 08:00'."""
    df = read_table(spark, data_dir, name)
    if cutoff is None or name not in OBSERVED_AT_COLUMNS:
        return df
    return df.filter(col(OBSERVED_AT_COLUMNS[name]) < lit(cutoff).cast("timestamp_ntz"))


def read_pages(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Read pages from one of `PAGE_STORES`, or by default union all available stores. IDs overlap across stores."""
    if store not in (None, *PAGE_STORES):
        raise InputError(f"store must be {' or '.join(PAGE_STORES)}")
    available_stores = [
        name for name in PAGE_STORES if has_table(spark, data_dir, name)
    ]
    stores = [store] if store else available_stores or PAGE_STORES
    return reduce(
        DataFrame.union, (read_table(spark, data_dir, name) for name in stores)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int
) -> DataFrame:
    """Read `<name>.parquet` as a file stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default Spark ignores files more than a week older than the latest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return reader.parquet(
        files.path_to_glob(files.require_path(spark, f"{data_dir}/{name}.parquet"))
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in `data_dir`."""
    return bool(list_current_parts(spark, f"{data_dir}/{name}")) or files.exists(
        spark, f"{data_dir}/{name}.parquet"
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files instead of the declared schema."""
    return spark.read.parquet(*_table_paths(spark, data_dir, name))


def validate_table_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise `InputError` if a table's files lack a declared column, which `read_table` would fill with nulls."""
    require_columns(
        read_with_inferred_schema(spark, data_dir, name),
        to_struct_type(SCHEMAS[name]).names,
        name,
    )


def _table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    return list_current_parts(spark, f"{data_dir}/{name}") or [
        files.require_path(spark, f"{data_dir}/{name}.parquet")
    ]


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise `InputError` listing any required columns missing from `df`."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise InputError(
            f"{source_name} lacks the required columns {', '.join(missing)}"
        )

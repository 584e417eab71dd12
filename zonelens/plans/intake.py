"""Ingestion jobs: extract download links, unpack archives, build the lookup, map registries and load tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from zonelens.functions.names import PRIORITY_TLD
from zonelens.lineage import checkpoint, materialize
from zonelens.operators import archives, csv_loading, directory, domain_list, page_links
from zonelens.operators.keyed import broadcast_if_small, earliest_per_key
from zonelens.operators.ordering import add_row_numbers_presorted, add_row_numbers
from zonelens.sources import folders
from zonelens.sources.catalog import publish_table, publish_view
from zonelens.sources.formats import CSV, TEXT
from zonelens.sources.stored import OutputStore
from zonelens.sources.tables import read_table

LINK_COLUMNS = ("domain", "count", "tld", "rdap", "rdap_link")


def download_menu_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the second link of each dropdown menu in the stored pages, and write them to `menu_downloads`."""
    links = checkpoint(
        page_links.menu_links(read_table(spark, data_dir, "page_snapshots"))
    )
    OutputStore(spark, out_dir).store("menu_downloads", links.select("link"), TEXT)
    return links


def download_link_select(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the portal's own download links to `downloads`, ordered and deduplicated, excluding account menus."""
    links = page_links.select_downloads(read_table(spark, data_dir, "page_snapshots"))
    OutputStore(spark, out_dir).store("downloads", links.select("link"), TEXT)
    return links


def archive_unpack_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the lines of all zip files in `data_dir` into the text output `merged_list`.

    Lines are ordered by file name, archive member and position within the member. Archives that can't be fully read
    contribute no lines and are quarantined in `unreadable_archives`.
    """
    outputs = OutputStore(spark, out_dir)
    lines = _unpack_archives(outputs, folders.list_files(spark, data_dir))
    outputs.store("merged_list", lines.select("line"), TEXT)
    return lines


def _unpack_archives(
    outputs: OutputStore, files: DataFrame, key: str = "file_name"
) -> DataFrame:
    lines, unreadable_archives = archives.unpack_archives(files, key)
    outputs.quarantine("unreadable_archives", unreadable_archives)
    return lines


def archive_list_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Ingest the zip files in `archive_dir` into `merged_list` and the tables `domain_lines` and `domain_links`.

    `data_dir` holds the registry directory and, by default, the archives. `domain_links` has one row per domain with
    the line number and archive of its first occurrence, its occurrence count, and its RDAP lookup URL.
    """
    outputs = OutputStore(spark, out_dir)
    registries = directory.get_first_entries(
        read_table(spark, data_dir, "registry_bootstrap")
    )
    lines = add_row_numbers_presorted(
        _unpack_archives(outputs, folders.list_files(spark, archive_dir or data_dir)),
        "line_no",
    )
    outputs.store("merged_list", lines.select("line"), TEXT)
    outputs.store("domain_lines", lines.select("line_no", "line"))

    links = directory.join_registries(
        domain_list.build_deduplicated_lookup(lines, "file_name"), registries
    )
    columns = [
        "domain",
        "line_no",
        "file_name",
        "occurrences",
        "count",
        "tld",
        "rdap",
        "rdap_link",
    ]
    return outputs.store("domain_links", links.select(columns))


def list_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the text files in `data_dir` into the table `domain_lines`, numbering the lines in file name order."""
    # Spark zero-pads part file numbers to only five digits, so pad to six to keep them in numeric order.
    file_sort_key = regexp_replace("file_name", r"\Apart-(?=[0-9]{5}-)", "part-0")
    numbered_lines = add_row_numbers(
        folders.read_lines(spark, data_dir),
        [file_sort_key, "start", "line_id"],
        "line_no",
    )
    return OutputStore(spark, out_dir).store(
        "domain_lines", numbered_lines.select("line_no", "line")
    )


def list_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Find the domains added or removed in the latest download, read from `archive_dir` or else `list_archives`.

    Check `unreadable_archives` before acting on the result: domains in those archives appear as removed.
    """
    outputs = OutputStore(spark, out_dir)
    if archive_dir:
        new_lines = _unpack_archives(outputs, folders.list_files(spark, archive_dir))
    else:
        new_lines = _unpack_archives(
            outputs, read_table(spark, data_dir, "list_archives"), key="archive_id"
        )
    return domain_list.diff_lists(
        read_table(spark, data_dir, "domain_lines"), new_lines
    )


def directory_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the JSON files in `data_dir` into `registry_bootstrap`, using their modification time as `fetched_at`."""
    documents = add_row_numbers(
        folders.read_whole_files(spark, data_dir, ".json"), ["file_name"], "fetch_id"
    )
    body = folders.decode_utf8("content")
    fetches = documents.select(
        "fetch_id", col("modified_at").alias("fetched_at"), body.alias("body")
    )
    return OutputStore(spark, out_dir).store("registry_bootstrap", fetches)


def registry_map_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the mapping from TLD to registry URL to the CSV `registry_map`, and report `unreadable_directories`."""
    outputs = OutputStore(spark, out_dir)
    fetches = read_table(spark, data_dir, "registry_bootstrap")
    outputs.quarantine(
        "unreadable_directories", directory.unreadable_directories(fetches)
    )
    registries = checkpoint(directory.registry_map(fetches))
    outputs.store("registry_map", registries.select("tld", "rdap"), CSV)
    return registries


def list_tld_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every non-blank line, with its TLD and the total list size, to the CSV `lookup`."""
    lookup = domain_list.build_lookup(read_table(spark, data_dir, "domain_lines"))
    return OutputStore(spark, out_dir).store("lookup", lookup, CSV)


def rdap_link_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the CSV `lookup` to the CSV `registry_entries` and write each line's request URL to `rdap_links`."""
    outputs = OutputStore(spark, out_dir)
    lookup = list_tld_counts(spark, data_dir, outputs.folder)
    registries = directory.registry_map(
        read_table(spark, data_dir, "registry_bootstrap")
    )
    links = directory.join_registries(
        lookup, outputs.store("registry_entries", registries, CSV)
    )
    return outputs.store("rdap_links", links.select("line_no", *LINK_COLUMNS), CSV)


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the normalized column names of each stored CSV file, and whether it can be loaded."""
    return csv_loading.audit_headers(read_table(spark, data_dir, "csv_files"))


def raw_table_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "link_table",
    view: str = "links_by_priority",
) -> DataFrame:
    """Load the CSV link files in `data_dir` into the table `links` as string columns, deduplicated by domain.

    The first record per domain is kept, ordered by file name and position. Files without a valid header and records
    with the wrong field count go to `rejected_links`. Rows are published as `table`, and in priority order as `view`.
    """
    outputs = OutputStore(spark, out_dir)
    records, column_exprs = _read_deduplicated_records(outputs, data_dir, LINK_COLUMNS)
    return _publish_links(
        outputs, records.select(*column_exprs, "file_name"), table, view
    )


def csv_open_schema_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "wide_link_table",
    view: str = "wide_links_by_priority",
) -> DataFrame:
    """Like `raw_table_load`, but with the union of all header columns, in order of first appearance."""
    outputs = OutputStore(spark, out_dir)
    records, column_exprs = _read_deduplicated_records(outputs, data_dir)
    _publish_links(outputs, records.select(*column_exprs), table, view)
    return spark.table(view)


def _read_deduplicated_records(
    outputs: OutputStore, input_dir: str, columns: Sequence[str] = ()
) -> tuple[DataFrame, list[Column]]:
    """Return the first record per domain and the expressions that select `columns` (default: all header columns)."""
    ranges = csv_loading.split_record_ranges(
        folders.list_files(outputs.spark, input_dir)
    )
    headers = broadcast_if_small(csv_loading.read_headers(ranges, "domain"))
    columns = columns or csv_loading.collect_column_names(headers) or ["domain"]
    records = materialize(csv_loading.read_records(ranges, headers, columns))
    outputs.quarantine(
        "rejected_links", csv_loading.get_rejected_records(headers, records)
    )

    keyed_records = records.withColumn("domain", col("cells")[columns.index("domain")])
    first_records = earliest_per_key(
        keyed_records.filter("rejected is null and domain is not null"),
        ["domain"],
        ["file_name", "place"],
    )
    return first_records, [
        col("cells")[index].alias(name) for index, name in enumerate(columns)
    ]


def _publish_links(
    outputs: OutputStore, rows: DataFrame, table: str, view: str
) -> DataFrame:
    links_table = outputs.table("links", rows.schema)
    links_table.replace(rows)
    published_rows = publish_table(links_table, table)
    publish_view(
        outputs.spark, view, table, f"NOT endswith(domain, '.{PRIORITY_TLD}'), domain"
    )
    return published_rows

"""End-to-end pipeline producing one wide row per domain: full builds, incremental runs and user table enrichment."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from zonelens import files
from zonelens.errors import InputError
from zonelens.lineage import write_with_observation
from zonelens.operators import (
    catalog,
    crawl,
    directory,
    dns,
    domain_list,
    registrations,
    scans,
    subdomains,
)
from zonelens.operators.bloom import BroadcastBloomFilter
from zonelens.operators.keyed import latest_per_key
from zonelens.operators.widening import domain_join_key, widen
from zonelens.sources.catalog import publish_table, read_catalog_rows
from zonelens.sources.formats import BUCKETED, CSV, bucket_count
from zonelens.sources.stored import (
    OutputStore,
    StoredTable,
    list_current_parts,
    read_stored,
)
from zonelens.sources.tables import (
    SCHEMAS,
    validate_table_columns,
    has_table,
    read_as_of,
    read_with_inferred_schema,
    require_columns,
)

log = logging.getLogger(__name__)

# Log tables containing raw text, which is much more expensive to parse than to filter.
_PRINTED_LOGS = ("rdap_responses", "subdomain_runs", "dns_lookups", "spider_logs")


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: `compute` turns the input `tables` into one row per domain; `unused` columns are dropped."""

    output: str
    tables: tuple[str, ...]
    compute: Callable[..., DataFrame]
    join_type: str = "left"
    unused: tuple[str, ...] = ()


def _build_domain_links(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    # Repartition by domain before adding the link columns, so the shuffle moves narrower rows.
    lookup = domain_list.build_lookup(lines, distinct=True).repartition(
        bucket_count(lines.sparkSession), "domain"
    )
    links = directory.join_registries(lookup, directory.get_first_entries(fetches))
    return links.select("domain", "count", "tld", "rdap", "rdap_link")


def _get_latest_scans(attempts: DataFrame) -> DataFrame:
    return latest_per_key(scans.scan_results(attempts), ["domain"], ["scan_id"])


STAGES = {
    "links": Stage(
        "stage_links", ("domain_lines", "registry_bootstrap"), _build_domain_links
    ),
    "registry": Stage(
        "stage_registrations",
        ("rdap_responses",),
        registrations.first_records,
        join_type="inner",
    ),
    "subdomains": Stage(
        "stage_subdomains",
        ("subdomain_runs",),
        subdomains.count_by_first_tool,
        unused=("tool",),
    ),
    "dns": Stage(
        "stage_dns", ("dns_lookups",), dns.wide_records, unused=("failed_lookups",)
    ),
    "pages": Stage(
        "stage_pages",
        ("spider_logs", "catalog_rows"),
        crawl.spider_counts,
        unused=("reused",),
    ),
    "accessibility": Stage(
        "catalog",
        ("a11y_attempts",),
        _get_latest_scans,
        unused=("scan_id", "attempt_no"),
    ),
}


def domain_catalog_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "domain_catalog",
    catalog_path: str | None = None,
    seen_before: str | None = None,
) -> DataFrame:
    """Run all stages, store the result as `catalog` and publish it under the name `table`.

    Each stage writes its input columns plus its own, and a restart skips completed stages; use a new `out_dir` to
    build a new catalog. Only domains with a valid registry response are kept. Page counts are reused from the
    catalog at `catalog_path` (default: `catalog_rows`). Observations at or after `seen_before` are ignored.
    """
    inputs = _PipelineInputs(spark, data_dir, catalog_path, seen_before)
    return publish_table(_run_pipeline(OutputStore(spark, out_dir), inputs), table)


def catalog_rollover(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "saved_catalog",
    seen_before: str | None = None,
) -> DataFrame:
    """Run the pipeline against the catalog saved in `out_dir`, append the changed rows, and publish it as `table`.

    The saved catalog, `catalog_rows`, is seeded from the one in `data_dir` if it exists. Rows are tagged with their
    `run_no`, and each run's wide catalog is kept in `runs/<run_no>`. An interrupted run resumes on restart.
    """
    outputs = OutputStore(spark, out_dir)
    catalog_table = outputs.table(
        "catalog_rows", f"{SCHEMAS['catalog_rows']}, run_no int"
    )
    if not catalog_table.exists():
        has_seed_catalog = has_table(spark, data_dir, "catalog_rows")
        seed_rows = (
            read_catalog_rows(spark, data_dir)
            if has_seed_catalog
            else catalog_table.read()
        )
        catalog_table.replace(seed_rows.withColumn("run_no", lit(0)))
    run_no = len(list_current_parts(spark, catalog_table.path))
    wide_table = _run_pipeline(
        OutputStore(spark, outputs.path(f"runs/{run_no}")),
        _PipelineInputs(spark, data_dir, catalog_table.path, seen_before),
    )
    catalog_table.append(
        catalog.get_changed_rows(
            catalog_table.read(), catalog.to_catalog_schema(wide_table.read())
        ).withColumn("run_no", lit(run_no))
    )
    return publish_table(catalog_table, table)


def own_table_enrich(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
    stages: str = "registry,subdomains,dns,accessibility",
) -> DataFrame:
    """Enrich any table that has a `domain` column using the comma-separated `stages`, and store it as `enriched`.

    `table_path` is Parquet, a stored table, or CSV if it ends in .csv; the default is `catalog_rows`. All input rows
    and columns are preserved, and a stage overwrites same-named columns only for domains it has a result for.
    A Bloom filter prunes records for domains outside the table before they are parsed or joined.
    """
    valid_stages = [name for name in STAGES if name != "links"]
    selected_stages = set(stages.replace(",", " ").split())
    if not selected_stages or not selected_stages.issubset(valid_stages):
        raise InputError(f"stages must be some of {', '.join(valid_stages)}")
    rows = (
        _read_user_table(spark, str(table_path))
        if table_path
        else read_with_inferred_schema(spark, data_dir, "catalog_rows")
    )
    require_columns(rows, ["domain"], "The table to enrich")
    bloom_filter = BroadcastBloomFilter(rows.select(domain_join_key()), "domain")
    inputs = _PipelineInputs(spark, data_dir, remaining=bloom_filter)
    results = [
        inputs.results(STAGES[name]).filter(col("domain") != "")
        for name in valid_stages
        if name in selected_stages
    ]
    # Scans and DMARC lookups are read unfiltered, so their results can still include unneeded domains.
    filtered_results = [bloom_filter.thin(result, col("domain")) for result in results]
    return OutputStore(spark, out_dir).store("enriched", widen(rows, filtered_results))


def _read_user_table(spark: SparkSession, path: str) -> DataFrame:
    input_paths = list_current_parts(spark, path) or [files.require_path(spark, path)]
    return (
        spark.read.csv(input_paths, **CSV.read_options)
        if path.endswith(".csv")
        else spark.read.parquet(*input_paths)
    )


@dataclass(frozen=True)
class _PipelineInputs:
    spark: SparkSession
    data_dir: str
    catalog_path: str | None = None
    seen_before: str | None = None
    remaining: BroadcastBloomFilter | None = None

    def results(self, stage: Stage) -> DataFrame:
        return stage.compute(*map(self._read, stage.tables)).drop(*stage.unused)

    def _read(self, table: str) -> DataFrame:
        if table == "catalog_rows" and self.catalog_path:
            return read_catalog_rows(self.spark, self.data_dir, self.catalog_path)
        validate_table_columns(self.spark, self.data_dir, table)
        rows = read_as_of(self.spark, self.data_dir, table, self.seen_before)
        if self.remaining is None or table not in _PRINTED_LOGS:
            return rows
        return self.remaining.thin(
            rows, dns.owning_domain() if table == "dns_lookups" else col("domain")
        )


def _run_pipeline(outputs: OutputStore, inputs: _PipelineInputs) -> StoredTable:
    """Run all unfinished stages in order and return the final table.

    The first stage buckets by domain and later stages use bucketed joins, so wide rows are never shuffled. Once the
    set of domains is final, a Bloom filter prunes other domains' raw logs before they are parsed or shuffled.
    """
    spark = outputs.spark
    stage_table = None
    domain_count = None
    for stage in STAGES.values():
        if list_current_parts(spark, outputs.path(stage.output)):
            log.info("Skipping %s, which is finished", stage.output)
            stage_table = outputs.table(
                stage.output,
                read_stored(spark, outputs.path(stage.output)).schema,
                BUCKETED,
            )
            continue
        if stage_table is None:
            rows = inputs.results(stage).repartition(bucket_count(spark), "domain")
        else:
            rows = stage_table.read()
            require_columns(rows, ["domain"], f"The input of {stage.output}")
            if stage.join_type == "left" and inputs.remaining is None:
                inputs = replace(
                    inputs,
                    remaining=BroadcastBloomFilter(rows, "domain", keys=domain_count),
                )
            rows = rows.join(
                inputs.results(stage).hint("merge"), "domain", stage.join_type
            )
        stage_table = outputs.table(stage.output, rows.schema, BUCKETED)
        if stage.join_type == "inner":
            _, domain_count = write_with_observation(
                stage_table.replace, rows, count("*")
            )
        else:
            stage_table.replace(rows)
    return stage_table

"""Registration jobs: flattened domain records, change history, and aggregate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from zonelens import files
from zonelens.functions.names import has_priority_tld
from zonelens.lineage import checkpoint
from zonelens.operators import registrars, registrations
from zonelens.operators.domain_list import parse_list_entries, get_listed_domains
from zonelens.operators.ordering import assign_batches, add_row_numbers
from zonelens.operators.queues import LOOKUP_BATCH_SIZE
from zonelens.operators.registrations import (
    ADDRESS_COLUMNS,
    RECORD_SCHEMA,
    REQUEST_ORDER,
)
from zonelens.sources import resume
from zonelens.sources.catalog import read_catalog_rows
from zonelens.sources.formats import CSV
from zonelens.sources.resume import AUTO_BATCHES_PER_COMMIT
from zonelens.sources.stored import OutputStore
from zonelens.sources.tables import read_as_of, read_table

_INPUTS = ("domain_lines", "rdap_responses")
_HANDLED = "batch_no bigint, run_no int"


def _read_rdap_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rdap_responses")


def rdap_enrich(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = LOOKUP_BATCH_SIZE,
    batches_per_commit: int = AUTO_BATCHES_PER_COMMIT,
) -> DataFrame:
    """Append a 20-column record to `registrations` for each listed domain with a valid response.

    Saved domains are skipped and failed ones remain pending. Responses with an invalid body are quarantined in
    `bad_bodies`.
    """
    batches_per_commit = resume.max_batches_per_commit(batch_size, batches_per_commit)
    outputs = OutputStore(spark, out_dir)
    table = outputs.table("registrations", RECORD_SCHEMA)

    def build_batches() -> DataFrame:
        return assign_batches(
            get_listed_domains(read_table(spark, data_dir, "domain_lines")),
            ["line_no"],
            batch_size,
        )

    def build_records() -> DataFrame:
        valid_df, invalid_df = registrations.sort_answers(
            resume.filter_unsaved_observations(
                _read_rdap_responses(spark, data_dir), table
            )
        )
        outputs.quarantine(
            "bad_bodies",
            outputs.table("bad_bodies", invalid_df.schema)
            .read()
            .union(invalid_df)
            .distinct(),
        )
        return registrations.flatten_earliest(valid_df).drop(*REQUEST_ORDER)

    input_digest = resume.input_stamp(
        spark, data_dir, _INPUTS, batch_size, batches_per_commit
    )
    return resume.save_in_batches(
        outputs, table, input_digest, build_batches, build_records, batches_per_commit
    )


def rdap_mark_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = LOOKUP_BATCH_SIZE,
    batches_per_commit: int = AUTO_BATCHES_PER_COMMIT,
    seen_before: str | None = None,
    last_batch: int = -1,
) -> DataFrame:
    """Process the batches after the high-water mark `registry_mark`, up to `last_batch` (-1 for no limit).

    Each domain is assigned to the batch of its first occurrence in the list. Domains with a valid response are
    appended to `marked_registrations` and the rest to `due_domains`; the mark advances past the batch in both cases.
    Returns the union of the two tables.
    """
    batches_per_commit = resume.max_batches_per_commit(batch_size, batches_per_commit)
    outputs = OutputStore(spark, out_dir)
    saved_table = outputs.table(
        "marked_registrations", f"{RECORD_SCHEMA}, request_id bigint, {_HANDLED}"
    )
    pending_table = outputs.table("due_domains", f"domain string, {_HANDLED}")
    high_water_mark = resume.HighWaterMark(outputs, "registry_mark")
    last_committed = high_water_mark.read()
    run_no = (
        len(files.list_child_names(spark, outputs.path("registry_runs"), "[0-9]*")) + 1
    )

    def build_staged_rows() -> DataFrame:
        entries_df = assign_batches(
            parse_list_entries(read_table(spark, data_dir, "domain_lines")),
            ["line_no"],
            batch_size,
        )
        domains_df = entries_df.groupBy("domain").agg(
            F.min("batch_no").alias("batch_no")
        )
        # Add a null-domain placeholder per batch so the mark also advances past batches with only duplicates.
        pending_df = saved_table.unsaved(domains_df, "domain").unionByName(
            entries_df.select("batch_no").distinct(), True
        )
        pending_df = pending_df.filter(
            (col("batch_no") > last_committed)
            & ((col("batch_no") <= last_batch) | lit(last_batch < 0))
        )
        responses_df = resume.filter_unsaved_observations(
            read_as_of(spark, data_dir, "rdap_responses", seen_before), saved_table
        )
        records_df = registrations.flatten_earliest(
            registrations.parse_valid_responses(responses_df)
        ).drop("requested_at")
        commit_no = resume.commit_number(
            col("batch_no") - last_committed, batches_per_commit
        )
        return pending_df.join(records_df, "domain", "left").withColumns(
            {"run_no": lit(run_no), "commit_no": commit_no}
        )

    if not pending_table.read().filter(col("batch_no") > last_committed).isEmpty():
        pending_table.replace(
            pending_table.read().filter(col("batch_no") <= last_committed)
        )
    for commit_df in resume.stage_commits(
        outputs, f"registry_runs/{run_no}", build_staged_rows
    ):
        saved_table.append(commit_df.filter("request_id is not null"))
        pending_table.append(
            commit_df.filter("request_id is null and domain is not null").select(
                *pending_table.schema.names
            )
        )
        high_water_mark.move_to(commit_df, F.max("batch_no"))
    return saved_table.read().unionByName(
        pending_table.read(), allowMissingColumns=True
    )


def rdap_enrich_short(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extend_registrations: bool = False,
) -> DataFrame:
    """Append records without the registrar address to the CSV table `short_registrations`, .nl domains first.

    Saved domains are skipped. With `extend_registrations`, the rows are also appended by column name to the
    20-column table written by `rdap_enrich`. Returns the records for the entire list with their `position`.
    """
    outputs = OutputStore(spark, out_dir)
    wide_table = outputs.table("registrations", RECORD_SCHEMA)
    short_table = outputs.table(
        "short_registrations", wide_table.read().drop(*ADDRESS_COLUMNS).schema, CSV
    )
    input_digest = resume.input_stamp(spark, data_dir, _INPUTS)
    columns = short_table.schema.names
    needs_update = not resume.is_complete(short_table, input_digest)

    records_df = short_table.read().withColumn("is_new", lit(False))
    if needs_update:
        new_df = registrations.first_records(
            resume.filter_unsaved_observations(
                _read_rdap_responses(spark, data_dir), short_table
            ),
            columns[1:],
        )
        records_df = records_df.union(new_df.select(*columns, lit(True)))
    listed_df = records_df.join(
        get_listed_domains(read_table(spark, data_dir, "domain_lines")), "domain"
    )
    # Row numbering reads its input twice. Checkpointing before the join would lose the partitioning by domain.
    numbered_df = add_row_numbers(
        checkpoint(listed_df), [~has_priority_tld("domain"), "line_no"], "position"
    )
    if needs_update:
        short_table.append(numbered_df.filter("is_new").select(*columns))
        resume.mark_complete(short_table, input_digest)
    if extend_registrations:
        wide_table.append_new(numbered_df.select(*columns), "domain")
    return numbered_df.select("domain", "position", *columns[1:])


def rdap_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each domain's current contacts by role, with name, email and postal address."""
    return registrations.contacts(_read_rdap_responses(spark, data_dir))


def rdap_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's registry event dates as strings and as validated UTC timestamps."""
    return registrations.extract_event_dates(_read_rdap_responses(spark, data_dir))


def domain_expiry_watch(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """List the registrations that were within `days` of expiry when last seen, as their records go stale first."""
    return registrations.find_expiring_domains(
        _read_rdap_responses(spark, data_dir), days
    )


def rdap_change_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the change history of each domain's status, registrar and name servers to `registration_history`."""
    history_df = registrations.build_change_history(
        _read_rdap_responses(spark, data_dir)
    )
    return OutputStore(spark, out_dir).store("registration_history", history_df)


def registrar_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank registrars within each TLD, with their market share and DNSSEC-signed domains."""
    return registrars.compute_market_share(_read_rdap_responses(spark, data_dir))


def registrar_transfers(
    spark: SparkSession, data_dir: str, catalog_path: str | None = None
) -> DataFrame:
    """Count the domains transferred between registrars since the catalog was built."""
    return registrars.count_transfers(
        read_catalog_rows(spark, data_dir, catalog_path),
        _read_rdap_responses(spark, data_dir),
    )


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize domain counts and DNSSEC adoption by TLD and registration year."""
    return registrars.summarize_cohorts(_read_rdap_responses(spark, data_dir))


def registrant_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrant email addresses associated with multiple domains."""
    return registrars.find_registrant_portfolios(_read_rdap_responses(spark, data_dir))

"""Streaming jobs over registry RDAP responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    least,
    lit,
    make_dt_interval,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from zonelens.errors import require_positive
from zonelens.functions import rdap
from zonelens.lineage import checkpoint
from zonelens.operators import registrations, traffic
from zonelens.operators.keyed import broadcast_if_small, earliest_per_key, join_lookup
from zonelens.operators.registrations import REQUEST_ORDER, TRACKED_FIELDS
from zonelens.sources.stored import OutputStore
from zonelens.sources.tables import stream_table
from zonelens.streaming.runner import (
    BYTES_PER_BATCH,
    UpsertTable,
    run_available_now,
    deduplicate_stream,
    foreach_batch_sink,
)

_HOURLY_STATS_SCHEMA = """
    registry string, window_start timestamp_ntz, requests bigint, answered bigint, limited bigint, failed bigint,
    timed bigint, total_ms bigint, mean_elapsed_ms double"""
_RATE_LIMIT_STATE_SCHEMA = """
    registry string, requests bigint, limited bigint, switch_request_id bigint, switched_at timestamp_ntz,
    first_limited array<struct<requested_at: timestamp_ntz, request_id: bigint>>"""
_BURSTS_SCHEMA = """
    registry string, first_at timestamp_ntz, last_at timestamp_ntz, requests bigint, domains bigint,
    superseded boolean"""


def stream_rdap_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Upsert the earliest valid response for each domain, and write invalid bodies to `quarantine`."""
    outputs = OutputStore(spark, out_dir)
    responses = stream_table(spark, data_dir, "rdap_responses", bytes_per_batch)
    earliest = earliest_per_key(
        registrations.extract_fields(responses, **TRACKED_FIELDS),
        ["domain"],
        REQUEST_ORDER,
    )
    table = UpsertTable(outputs, "first_responses", earliest.schema, ["domain"])
    rejected = registrations.bad_bodies(responses)
    quarantine = outputs.table("quarantine", rejected.schema)
    run_available_now(
        outputs,
        first_responses=foreach_batch_sink(earliest, table.upsert),
        quarantine=foreach_batch_sink(
            rejected,
            lambda batch_df, _: quarantine.append_new(
                batch_df.distinct(), "request_id"
            ),
        ),
    )
    return table.read().select("domain", "request_id", "requested_at", *TRACKED_FIELDS)


def stream_registry_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain answered, rate-limited and failed request counts and mean latency per registry and clock hour."""
    outputs = OutputStore(spark, out_dir)
    keys = ["registry", "window_start"]
    hourly_table = UpsertTable(outputs, "registry_hours", _HOURLY_STATS_SCHEMA, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_stats = checkpoint(traffic.aggregate_hourly(batch_df))
        previous = (
            hourly_table.read(before=batch_id)
            .join(batch_stats, keys, "left_semi")
            .select(*batch_stats.columns)
        )
        sum_exprs = (
            F.sum(column).alias(column)
            for column in batch_stats.columns
            if column not in keys
        )
        totals = previous.unionByName(batch_stats).groupBy(*keys).agg(*sum_exprs)
        hourly_table.upsert(
            totals.withColumn("mean_elapsed_ms", try_divide("total_ms", "timed")),
            batch_id,
        )

    responses = stream_table(spark, data_dir, "rdap_responses", bytes_per_batch)
    requests = deduplicate_stream(
        responses.select("registry", *REQUEST_ORDER, "http_status", "elapsed_ms")
    )
    run_available_now(
        outputs, registry_hours=foreach_batch_sink(requests, process_batch)
    )
    return hourly_table.read().drop("timed", "total_ms")


def stream_rate_limit_switch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    threshold: int = traffic.SWITCH_THRESHOLD,
) -> DataFrame:
    """Track each registry's request counts and the request at which its rate-limited count reached `threshold`.

    The state per registry is two counts and the earliest `threshold` rate-limited requests, so late data is still
    ranked correctly. To avoid skew, the state is updated from aggregates: no task gets all of a registry's requests.
    """
    require_positive(threshold=threshold)
    outputs = OutputStore(spark, out_dir)
    state_table = UpsertTable(
        outputs, "registry_limits", _RATE_LIMIT_STATE_SCHEMA, ["registry"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_states = _summarize_rate_limits(checkpoint(batch_df), threshold)
        state_table.upsert(
            _merge_rate_limit_states(
                state_table.read(before=batch_id), partial_states, threshold
            ),
            batch_id,
        )

    responses = stream_table(spark, data_dir, "rdap_responses", bytes_per_batch)
    requests = responses.select(
        "registry", *REQUEST_ORDER, rdap.is_rate_limited().alias("is_limited")
    )
    run_available_now(
        outputs,
        registry_limits=foreach_batch_sink(deduplicate_stream(requests), process_batch),
    )
    return state_table.read().drop("first_limited")


def _summarize_rate_limits(requests: DataFrame, threshold: int) -> DataFrame:
    """Build partial states from deduplicated requests.

    Each registry gets one row of counts, plus one row for each of its earliest `threshold` rate-limited requests.
    """
    counts = requests.groupBy("registry").agg(
        count("*").alias("requests"), count_if("is_limited").alias("limited")
    )
    # Spark applies this limit in each task before the shuffle.
    rank = row_number().over(Window.partitionBy("registry").orderBy(*REQUEST_ORDER))
    earliest = (
        requests.filter("is_limited")
        .withColumn("place", rank)
        .filter(col("place") <= threshold)
    )
    first_limited = earliest.select(
        "registry", array(struct(*REQUEST_ORDER)).alias("first_limited")
    )
    return counts.unionByName(first_limited, allowMissingColumns=True)


def _merge_rate_limit_states(
    states: DataFrame, partial_states: DataFrame, threshold: int
) -> DataFrame:
    switch_request = get("first_limited", threshold - 1)
    return (
        states.unionByName(partial_states, allowMissingColumns=True)
        .groupBy("registry")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("limited").alias("limited"),
            F.slice(
                sort_array(flatten(collect_list("first_limited"))), 1, threshold
            ).alias("first_limited"),
        )
        .withColumns(
            {
                "switch_request_id": switch_request.request_id,
                "switched_at": switch_request.requested_at,
            }
        )
    )


def stream_throttle_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    gap_seconds: int = traffic.BURST_GAP_SECONDS,
) -> DataFrame:
    """Sessionize each registry's rate-limited requests into bursts.

    A late request can merge two bursts, and distinct domain counts are not additive. Rate-limited requests are
    therefore stored, and each batch re-sessionizes a registry's requests from the earliest affected burst onward.
    It writes only the bursts that changed, and marks those merged into an earlier one as `superseded`.
    """
    outputs = OutputStore(spark, out_dir)
    responses = stream_table(spark, data_dir, "rdap_responses", bytes_per_batch)
    rate_limited = responses.filter(rdap.is_rate_limited()).select(
        "registry", *REQUEST_ORDER, "domain"
    )
    requests_table = UpsertTable(
        outputs, "limited_requests", rate_limited.schema, ["registry", *REQUEST_ORDER]
    )
    bursts_table = UpsertTable(
        outputs,
        "bursts",
        _BURSTS_SCHEMA,
        ["registry", "first_at"],
        removed="superseded",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_table.upsert(batch_df, batch_id)
        changes = _compute_burst_updates(
            bursts_table.read(before=batch_id),
            requests_table.changes(batch_id),
            requests_table.read(),
            gap_seconds,
        )
        bursts_table.upsert(changes, batch_id)

    run_available_now(outputs, bursts=foreach_batch_sink(rate_limited, process_batch))
    return bursts_table.read()


def _compute_burst_updates(
    bursts: DataFrame,
    new_requests: DataFrame,
    all_requests: DataFrame,
    gap_seconds: int,
) -> DataFrame:
    min_request_times = new_requests.groupBy("registry").agg(
        F.min("requested_at").alias("arrival")
    )
    is_affected = col("last_at") + make_dt_interval(secs=lit(gap_seconds)) >= col(
        "arrival"
    )
    cutoffs = broadcast_if_small(
        min_request_times.join(bursts, "registry", "left")
        .groupBy("registry")
        .agg(F.min(least("arrival", when(is_affected, col("first_at")))).alias("since"))
    )
    recent = all_requests.filter(
        col("requested_at") >= cutoffs.agg(F.min("since")).scalar()
    )
    affected_requests = join_lookup(recent, cutoffs, ["registry"]).filter(
        col("requested_at") >= col("since")
    )
    old_bursts = (
        join_lookup(bursts, cutoffs, ["registry"])
        .filter(col("first_at") >= col("since"))
        .drop("since")
    )
    new_bursts = checkpoint(
        traffic.sessionize_requests(affected_requests, gap_seconds).select(
            *bursts.columns
        )
    )
    tombstones = old_bursts.join(
        new_bursts, ["registry", "first_at"], "left_anti"
    ).withColumn("superseded", lit(True))
    return (
        new_bursts.subtract(old_bursts)
        .withColumn("superseded", lit(False))
        .unionByName(tombstones)
    )

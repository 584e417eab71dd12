"""Registry request analysis: rate limits, routing and outcomes. Duplicate requests are counted once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    day,
    floor,
    lag,
    least,
    lit,
    make_dt_interval,
    make_timestamp_ntz,
    max_by,
    month,
    struct,
    when,
    year,
)

from zonelens.errors import require_positive
from zonelens.functions import rdap
from zonelens.functions.dates import epoch_seconds
from zonelens.lineage import checkpoint
from zonelens.operators.keyed import broadcast_if_small, join_lookup
from zonelens.operators.ordering import KeyedSequences, add_row_numbers
from zonelens.operators.registrations import REQUEST_ORDER

# After this many rate-limited responses, requests are routed through the proxy.
SWITCH_THRESHOLD = 15
BURST_GAP_SECONDS = 300

# Exponential backoff: the retry delay starts at one hour and doubles up to this many times.
MAX_BACKOFF_EXPONENT = 7


def mark_proxy_switch(
    responses: DataFrame,
    threshold: int = SWITCH_THRESHOLD,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the rate-limited requests preceding each request and flag whether the count has reached `threshold`.

    The running count never resets. It is global unless `partition_cols` is given.
    """
    requests = responses.select(
        *partition_cols, *REQUEST_ORDER, rdap.is_rate_limited().alias("limited")
    ).distinct()
    counts = (
        KeyedSequences.of(requests, partition_cols, REQUEST_ORDER)
        .with_count_before("limited_before", col("limited"))
        .rows()
    )
    return counts.select(
        "request_id",
        "limited_before",
        (col("limited_before") >= threshold).alias("use_proxy"),
    )


def assign_routes_round_robin(responses: DataFrame, routes: int) -> DataFrame:
    """Assign requests to `routes` routes round-robin, in chronological order."""
    require_positive(routes=routes)
    numbered = add_row_numbers(
        responses.select(*REQUEST_ORDER).distinct(), REQUEST_ORDER, "turn", start=0
    )
    return numbered.select(
        "request_id", "turn", (col("turn") % routes).cast("int").alias("route")
    )


def _classify_requests(responses: DataFrame) -> DataFrame:
    """Return each distinct request with its outcome in `own`, classified independently of other requests."""
    outcome = (
        when(rdap.is_valid_response(), "saved")
        .when(rdap.is_http_ok(), "bad_body")
        .when(rdap.is_rate_limited(), "rate_limited")
        .when(col("http_status").isNull(), "no_reply")
        .otherwise("http_error")
    )
    return responses.select(
        *REQUEST_ORDER, "domain", "registry", "http_status", outcome.alias("own")
    ).distinct()


def summarize_outcomes(responses: DataFrame) -> DataFrame:
    """Count requests and distinct domains per registry and outcome.

    Requests after a domain's first success are redundant and are reported as 'already_done'.
    """
    requests = checkpoint(_classify_requests(responses))
    sort_key = struct(*REQUEST_ORDER)
    successes = (
        requests.filter(col("own") == "saved")
        .groupBy("domain")
        .agg(F.min(sort_key).alias("first_success"))
    )
    outcome = when(sort_key > col("first_success"), "already_done").otherwise(
        col("own")
    )
    return (
        join_lookup(requests, successes, ["domain"], "left")
        .groupBy("registry", outcome.alias("outcome"))
        .agg(count("*").alias("requests"), count_distinct("domain").alias("domains"))
    )


def plan_retries(responses: DataFrame) -> DataFrame:
    """Return requested domains that have no valid response, with their latest failure and next retry time.

    `retry_at` is null if the latest response was HTTP 404, meaning the registry has no record of the domain.
    """
    last_request = max_by(
        struct("registry", "own", "http_status", "requested_at"), struct(*REQUEST_ORDER)
    )
    backoff_hours = F.pow(
        lit(2), least(col("attempts") - 1, lit(MAX_BACKOFF_EXPONENT))
    ).cast("int")
    is_retryable = ~col("last.http_status").eqNullSafe(rdap.HTTP_NOT_FOUND)
    return (
        _classify_requests(responses)
        .groupBy("domain")
        .agg(
            F.max(col("own") == "saved").alias("saved"),
            count("*").alias("attempts"),
            last_request.alias("last"),
        )
        .filter(~col("saved"))
        .select(
            "domain",
            "last.registry",
            "attempts",
            col("last.own").alias("last_outcome"),
            when(
                is_retryable,
                col("last.requested_at") + make_dt_interval(hours=backoff_hours),
            ).alias("retry_at"),
        )
    )


def aggregate_hourly(requests: DataFrame) -> DataFrame:
    """Aggregate distinct requests into additive metrics per registry and hour: counts by status and total latency."""
    ts = col("requested_at")
    hour = make_timestamp_ntz(year(ts), month(ts), day(ts), F.hour(ts), lit(0), lit(0))
    return requests.groupBy("registry", hour.alias("window_start")).agg(
        count("*").alias("requests"),
        count_if(rdap.is_http_ok()).alias("answered"),
        count_if(rdap.is_rate_limited()).alias("limited"),
        count_if(~rdap.is_http_ok() & ~rdap.is_rate_limited()).alias("failed"),
        count("elapsed_ms").alias("timed"),
        F.sum("elapsed_ms").alias("total_ms"),
    )


def sessionize_requests(
    requests: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Sessionize each registry's distinct requests into bursts; a gap longer than `gap_seconds` starts a new one."""
    require_positive(gap_seconds=gap_seconds)
    burst_starts = broadcast_if_small(find_burst_starts(requests, gap_seconds))
    return (
        join_lookup(
            requests.withColumn("slot", _time_slot(gap_seconds)),
            burst_starts,
            ["registry", "slot"],
        )
        .groupBy("registry", "first_at")
        .agg(
            F.max("requested_at").alias("last_at"),
            count("*").alias("requests"),
            count_distinct("domain").alias("domains"),
        )
    )


def find_burst_starts(
    requests: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Return the burst start time, `first_at`, for each `registry` and non-empty time bucket (`slot`).

    Each bucket is `gap_seconds` wide, so all its requests belong to one burst. The window can therefore run over
    buckets, whose number is bounded by the time range rather than by a registry's request volume.
    """
    window = Window.partitionBy("registry").orderBy("slot")
    is_same_burst = col("first_at") <= lag("last_at").over(window) + make_dt_interval(
        secs=lit(gap_seconds)
    )
    return (
        requests.withColumn("slot", _time_slot(gap_seconds))
        .groupBy("registry", "slot")
        .agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
        .withColumn("opens_at", when(is_same_burst, None).otherwise(col("first_at")))
        .select("registry", "slot", F.max("opens_at").over(window).alias("first_at"))
    )


def _time_slot(seconds: int) -> Column:
    return floor(epoch_seconds("requested_at") / seconds).cast("bigint")

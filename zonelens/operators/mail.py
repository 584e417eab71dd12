"""Mail provider and email security analysis based on each domain's latest MX and TXT lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    col,
    concat,
    count,
    get,
    lit,
    lower,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from zonelens.functions import dns
from zonelens.functions.columns import with_optimizer_barrier
from zonelens.functions.names import strip_root_dot
from zonelens.lineage import checkpoint
from zonelens.operators.dns import get_latest_records

# DMARC policies defined in RFC 7489, and the subset that keeps spoofed mail out of inboxes.
DMARC_POLICIES = ("none", "quarantine", "reject")
ENFORCING_POLICIES = ("quarantine", "reject")


def is_spf(record: Column) -> Column:
    """Check whether a TXT record is an SPF record (RFC 7208)."""
    return record.rlike(r"(?i)\Av=spf1(?: |\z)")


def assess_security_posture(lookups: DataFrame) -> DataFrame:
    """Return the SPF record count and DMARC policy for each domain with an answered TXT lookup.

    The policy is 'unknown' if the DMARC lookup has no answer, 'missing' if there is no record, and 'invalid' for
    multiple records or an unrecognized value. `protected` requires exactly one SPF record and an enforcing policy.
    """
    answers = get_latest_records(lookups, "TXT").filter(col("records").isNotNull())
    is_dmarc = col("query_name").startswith(dns.DMARC_PREFIX)
    spf_counts = answers.filter(~is_dmarc).select(
        col("query_name").alias("domain"),
        array_size(F.filter("records", is_spf)).alias("spf_records"),
    )

    tag_lists = transform(
        "records", lambda record: split(replace(lower(record), lit(" ")), ";")
    )
    dmarc = answers.filter(is_dmarc).select(
        dns.extract_dmarc_domain("query_name").alias("domain"),
        F.filter(tag_lists, lambda tags: tags[0] == "v=dmarc1").alias("published"),
    )
    raw_policy = substr(
        get(F.filter(get("published", 0), lambda tag: tag.startswith("p=")), 0), lit(3)
    )
    policy = (
        when(col("published").isNull(), "unknown")
        .when(array_size("published") == 0, "missing")
        .when(
            (array_size("published") == 1) & raw_policy.isin(*DMARC_POLICIES),
            raw_policy,
        )
        .otherwise("invalid")
    )
    posture = spf_counts.join(dmarc, "domain", "left").select(
        "domain", "spf_records", policy.alias("dmarc_policy")
    )
    is_protected = (col("spf_records") == 1) & col("dmarc_policy").isin(
        *ENFORCING_POLICIES
    )
    return posture.withColumn("protected", is_protected)


def compute_provider_share(lookups: DataFrame) -> DataFrame:
    """Compute the number and share of domains per mail provider.

    The provider is the last two labels of the preferred MX host, '(self)' if self-hosted, or '(none)' for a null MX.
    """

    def parse_mx_record(record: Column) -> Column:
        return struct(
            substring_index(record, " ", 1).cast("int").alias("preference"),
            strip_root_dot(lower(substring_index(record, " ", -1))).alias("host"),
        )

    valid_records = F.filter(
        "records", lambda record: record.rlike(r"\A[0-9]{1,5} [^ ]+\z")
    )
    primary_mx = array_min(transform(valid_records, parse_mx_record)).host
    hosts = (
        get_latest_records(lookups, "MX")
        .select("query_name", with_optimizer_barrier(primary_mx).alias("host"))
        .dropna()
    )

    host = col("host")
    domain = lower("query_name")
    provider = (
        when(host == "", "(none)")
        .when((host == domain) | host.endswith(concat(lit("."), domain)), "(self)")
        .otherwise(substring_index(host, ".", -2))
    )
    counts = checkpoint(
        hosts.groupBy(provider.alias("provider")).agg(count("*").alias("domains"))
    )
    return counts.withColumn(
        "share", col("domains") / counts.agg(F.sum("domains")).scalar()
    )

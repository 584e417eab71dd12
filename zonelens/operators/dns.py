"""DNS records from logged resolver lookups. A null `stdout` marks a failed lookup.

Answers are parsed in the scan stage, so only the extracted values are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    collect_list,
    count_if,
    get,
    inline,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from zonelens.functions import dns
from zonelens.functions.names import canonical_host
from zonelens.functions.text import is_filled, empty_if_null, join_sorted
from zonelens.lineage import checkpoint
from zonelens.operators.graph.chains import resolve_chains
from zonelens.operators.history import build_scd2_history
from zonelens.operators.keyed import join_lookup, latest_per_key
from zonelens.operators.registrations import get_latest_fields

LOOKUP_ORDER = ("looked_up_at", "lookup_id")

_DMARC = "TXT_DMARC"
_RECORD_COLUMNS_DDL = ", ".join(
    f"nslookup{rtype.lower()} string" for rtype in (*dns.RECORD_TYPES, "PTR", _DMARC)
)
RECORD_SCHEMA = f"domain string, {_RECORD_COLUMNS_DDL}, failed_lookups int"


def explode_answers(lookups: DataFrame) -> DataFrame:
    """Return one row per value of each distinct lookup, numbered in line order."""
    key_cols = ("lookup_id", "query_name", "query_type")
    answers = lookups.select(
        *key_cols, dns.parse_answer_values("stdout", "query_type").alias("records")
    ).distinct()
    return _explode_records(answers, "value_no", "value")


def get_latest_records(lookups: DataFrame, record_type: str) -> DataFrame:
    """Return the `records` of the latest `record_type` lookup per `query_name`, or null if that lookup failed."""
    answers = lookups.filter(F.col("query_type") == record_type).select(
        "query_name",
        *LOOKUP_ORDER,
        dns.parse_record_values("stdout", record_type).alias("records"),
    )
    return latest_per_key(answers, ["query_name"], LOOKUP_ORDER).drop(*LOOKUP_ORDER)


def _explode_records(
    answers: DataFrame, position_col: str, value_col: str
) -> DataFrame:
    exploded = answers.select("*", posexplode("records").alias(position_col, value_col))
    return exploded.withColumn(position_col, F.col(position_col) + 1).drop("records")


def get_dmarc_records(lookups: DataFrame) -> DataFrame:
    """Return the concatenated texts and the error of each domain's latest DMARC lookup."""
    answers = lookups.filter(dns.is_dmarc_lookup()).select(
        dns.extract_dmarc_domain("query_name").alias("domain"),
        *LOOKUP_ORDER,
        dns.join_record_values(dns.extract_dmarc_texts("stdout")).alias("dmarc"),
        "error",
    )
    return latest_per_key(answers, ["domain"], LOOKUP_ORDER).drop(*LOOKUP_ORDER)


def get_latest_answers(lookups: DataFrame, *record_types: str) -> DataFrame:
    """Return the latest `records` per `query_name` and `query_type`, plus the `dmarc` text of DMARC lookups.

    The result is checkpointed, so the log is scanned once regardless of how often the result is reused.
    """
    answers = lookups.filter(F.col("query_type").isin(*record_types)).select(
        "query_name",
        "query_type",
        *LOOKUP_ORDER,
        dns.parse_answer_values("stdout", "query_type", record_types).alias("records"),
        when(
            dns.is_dmarc_lookup(),
            dns.join_record_values(dns.extract_dmarc_texts("stdout")),
        ).alias("dmarc"),
    )
    return checkpoint(
        latest_per_key(answers, ["query_name", "query_type"], LOOKUP_ORDER).drop(
            *LOOKUP_ORDER
        )
    )


def reverse_names(answers: DataFrame) -> DataFrame:
    """Join each name's addresses from `get_latest_answers` to their PTR names; `name_no` is 0 if there are none."""

    def filter_by_type(record_type: str) -> DataFrame:
        return answers.filter(F.col("query_type") == record_type).select(
            "query_name", "records"
        )

    addresses = _explode_records(filter_by_type("A"), "address_no", "address")
    ptr_records = filter_by_type("PTR").withColumnRenamed("query_name", "address")
    joined = join_lookup(addresses, ptr_records, ["address"], "left").select(
        *addresses.columns, posexplode_outer("records").alias("name_no", "reverse_name")
    )
    return joined.withColumn("name_no", coalesce(F.col("name_no") + 1, lit(0)))


def wide_records(lookups: DataFrame) -> DataFrame:
    """Pivot to one row per `domain`, with columns for each record type, PTR names, DMARC text and failure count.

    A value is '' for an empty answer, and null if the latest lookup failed or none was made.
    """
    answers = get_latest_answers(lookups, *dns.MARKERS)
    domain = F.col("query_name").alias("domain")
    dmarc_domain = dns.extract_dmarc_domain("query_name").alias("domain")
    entry = struct(
        domain,
        F.col("query_type").alias("kind"),
        dns.join_record_values("records").alias("cell"),
    )
    dmarc_entry = struct(
        dmarc_domain, lit(_DMARC).alias("kind"), F.col("dmarc").alias("cell")
    )
    # A DMARC answer also populates a column of the domain it applies to, but DMARC-only domains are dropped.
    by_type = (
        answers.filter(F.col("query_type").isin(*dns.RECORD_TYPES))
        .select(
            inline(
                when(dns.is_dmarc_lookup(), array(entry, dmarc_entry)).otherwise(
                    array(entry)
                )
            )
        )
        .groupBy("domain")
        .agg(
            map_from_entries(collect_list(struct("kind", "cell"))).alias("cells"),
            count_if((F.col("kind") != _DMARC) & isnull("cell"))
            .cast("int")
            .alias("failed_lookups"),
        )
        .filter(map_keys("cells") != lit([_DMARC]))
    )
    sorted_ptr_records = sort_array(
        collect_list(struct("address_no", "name_no", "reverse_name"))
    )
    ptr_names = (
        reverse_names(answers)
        .filter(F.col("reverse_name").isNotNull())
        .groupBy(domain)
        .agg(
            dns.join_record_values(sorted_ptr_records.reverse_name).alias(
                "reverse_names"
            )
        )
    )
    return by_type.join(ptr_names, "domain", "left").select(
        "domain",
        *(
            try_element_at("cells", lit(rtype)).alias(f"nslookup{rtype.lower()}")
            for rtype in dns.RECORD_TYPES
        ),
        empty_if_null("reverse_names").alias("nslookupptr"),
        try_element_at("cells", lit(_DMARC)).alias("nslookuptxt_dmarc"),
        "failed_lookups",
    )


def owning_domain() -> Column:
    """Return the only domain whose wide record depends on a lookup, or null for PTR and DMARC lookups."""
    return when(
        (F.col("query_type") != "PTR") & ~dns.is_dmarc_lookup(), F.col("query_name")
    )


def get_failed_lookups(lookups: DataFrame) -> DataFrame:
    """Return the distinct failed lookups with their errors."""
    return lookups.filter(F.col("stdout").isNull()).drop("stdout").distinct()


def get_last_known_addresses(lookups: DataFrame) -> DataFrame:
    """Return the addresses from each name's latest A lookup, ignoring failed lookups. Supports streaming input."""
    answers = lookups.filter(_is_address_answer()).select(
        "query_name",
        "lookup_id",
        "looked_up_at",
        dns.join_record_values(dns.parse_record_values("stdout", "A")).alias(
            "addresses"
        ),
    )
    return latest_per_key(answers, ["query_name"], LOOKUP_ORDER)


def build_address_history(lookups: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each name's address set from its answered A lookups, ignoring address order."""
    addresses = dns.join_record_values(
        sort_array(array_distinct(dns.parse_record_values("stdout", "A")))
    )
    answers = lookups.filter(_is_address_answer()).select(
        "query_name", *LOOKUP_ORDER, addresses.alias("addresses")
    )
    history = build_scd2_history(
        answers.distinct(), "query_name", LOOKUP_ORDER, ["addresses"]
    )
    return history.withColumnRenamed("observations", "lookups")


def _is_address_answer() -> Column:
    return (F.col("query_type") == "A") & F.col("stdout").isNotNull()


def compare_nameservers(responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compare registry and DNS name servers for domains that have both, listing those unique to each source."""

    def normalize_hosts(hosts: Column) -> Column:
        return array_distinct(F.filter(transform(hosts, canonical_host), is_filled))

    registry_ns = get_latest_fields(
        responses, registered=lambda doc: normalize_hosts(doc.nameservers.ldhName)
    )
    dns_ns = get_latest_records(lookups, "NS").select(
        F.col("query_name").alias("domain"),
        normalize_hosts(F.col("records")).alias("served"),
    )
    verdict = (
        when(sort_array("registered") == sort_array("served"), "same")
        .when(arrays_overlap("registered", "served"), "overlap")
        .otherwise("disjoint")
    )
    joined = registry_ns.join(dns_ns, "domain").filter(
        (array_size("registered") > 0) & (array_size("served") > 0)
    )
    return joined.select(
        "domain",
        verdict.alias("verdict"),
        join_sorted(array_except("registered", "served")).alias("registry_only"),
        join_sorted(array_except("served", "registered")).alias("dns_only"),
    )


def resolve_aliases(lookups: DataFrame) -> DataFrame:
    """Resolve each current CNAME alias to its `final_name` and number of `hops`; both are null if it `loops`."""
    answers = lookups.filter(F.col("query_type") == "CNAME").select(
        canonical_host("query_name").alias("node"),
        *LOOKUP_ORDER,
        canonical_host(get(dns.extract_marker_values("stdout", "CNAME"), 0)).alias(
            "next"
        ),
    )
    aliases = latest_per_key(answers, ["node"], LOOKUP_ORDER).filter(is_filled("next"))
    return resolve_chains(aliases).select(
        F.col("node").alias("name"),
        F.col("end").alias("final_name"),
        "hops",
        F.col("end").isNull().alias("loops"),
    )


def classify_addresses(lookups: DataFrame) -> DataFrame:
    """Classify each canonical `name` by its latest answered A and AAAA lookups.

    The `state` is the first match of: 'resolves' if either has an address, 'dangling' if the name doesn't exist,
    'server_failure', 'no_address' if both are empty, and otherwise null.
    """
    answered = lookups.filter(
        F.col("query_type").isin("A", "AAAA") & F.col("stdout").isNotNull()
    )
    outcome = dns.classify_address_response("stdout").alias("outcome")
    outcomes = answered.select(
        canonical_host("query_name").alias("name"), "query_type", *LOOKUP_ORDER, outcome
    )

    def count_outcome(value: str) -> Column:
        return count_if(F.col("outcome") == value)

    state = (
        when(count_outcome("address") > 0, "resolves")
        .when(count_outcome("no_such_name") > 0, "dangling")
        .when(count_outcome("server_failure") > 0, "server_failure")
        .when(count_outcome("empty") == 2, "no_address")
    )
    return (
        latest_per_key(outcomes, ["name", "query_type"], LOOKUP_ORDER)
        .groupBy("name")
        .agg(state.alias("state"))
    )


def classify_aliases(lookups: DataFrame) -> DataFrame:
    """Classify each alias as 'loops', a state from `classify_addresses`, or 'unchecked' if no state is available.

    Resolvers follow aliases, so the alias's own state is the fallback when that of its final name is inconclusive.
    """
    states = checkpoint(classify_addresses(lookups))
    target_states = states.select(
        F.col("name").alias("final_name"), F.col("state").alias("at_end")
    )
    joined = join_lookup(
        resolve_aliases(lookups), target_states, ["final_name"], "left"
    ).join(states, "name", "left")
    conclusive_states = (
        when(F.col(col).isin("resolves", "dangling"), F.col(col))
        for col in ("at_end", "state")
    )
    state = coalesce(
        when(F.col("loops"), "loops"),
        *conclusive_states,
        "at_end",
        "state",
        lit("unchecked"),
    )
    return joined.select("name", "final_name", state.alias("state"))

"""The RDAP bootstrap directory (RFC 9224), which maps each top-level domain to its registry's server."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    concat,
    count_distinct,
    flatten,
    get,
    lit,
    lower,
    max_by,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)

from zonelens.functions.columns import with_optimizer_barrier, let
from zonelens.functions.documents import is_json_object, parse_json
from zonelens.functions.names import tld
from zonelens.functions.text import empty_if_null, strip_trailing
from zonelens.operators.keyed import broadcast_if_small, earliest_per_key


def parse_directories(fetches: DataFrame) -> DataFrame:
    """Replace `body` with `entries`: its (tld, rdap) pairs in document order, or null for an invalid directory."""
    services = try_variant_get(
        parse_json("body", "services variant").services, "$", "array<variant>"
    )
    entries = flatten(array_compact(transform(services, _parse_service_entries)))
    return fetches.select(
        "*",
        with_optimizer_barrier(when(is_json_object("body"), entries)).alias("entries"),
    ).drop("body")


def _parse_service_entries(service: Column) -> Column:
    """Pair each TLD of a service with its first URL. Return null unless it is two string arrays: TLDs and URLs."""

    def build_entries(arrays: Column) -> Column:
        tlds = array_compact(get(arrays, 0))
        url = get(get(arrays, 1), 0)
        entries = transform(
            tlds, lambda name: struct(name.alias("tld"), url.alias("rdap"))
        )
        return when((array_size(arrays) == 2) & url.isNotNull(), entries)

    has_only_strings = schema_of_variant(service) == "ARRAY<ARRAY<STRING>>"
    return when(
        has_only_strings, let(service.try_cast("array<array<string>>"), build_entries)
    )


def unreadable_directories(fetches: DataFrame) -> DataFrame:
    """Return the fetches whose body is not a single JSON object with a services array."""
    return parse_directories(fetches).filter(col("entries").isNull()).drop("entries")


def registry_map(fetches: DataFrame) -> DataFrame:
    """Return the latest valid directory as (entry_no, tld, rdap), keeping duplicate TLDs."""
    valid_directories = parse_directories(fetches).filter(col("entries").isNotNull())
    latest = valid_directories.agg(
        max_by("entries", struct("fetched_at", "fetch_id")).alias("entries")
    )
    return latest.select(posexplode("entries")).select(
        (col("pos") + 1).alias("entry_no"), "col.*"
    )


def get_first_entries(fetches: DataFrame) -> DataFrame:
    """Return `registry_map` deduplicated by TLD, keeping the first entry."""
    return earliest_per_key(registry_map(fetches), ["tld"], ["entry_no"])


def join_registries(lookup: DataFrame, registries: DataFrame) -> DataFrame:
    """Left join rows with `domain` and `tld` to the registry map and add `rdap_link` ('' if no registry matches)."""
    prefixed = registries.withColumn(
        "rdap_link", concat(strip_trailing("rdap", "/"), lit("/domain/"))
    )
    joined = lookup.join(broadcast_if_small(prefixed), "tld", "left")
    return joined.withColumn("rdap_link", empty_if_null(concat("rdap_link", "domain")))


def find_unmatched_tlds(entries: DataFrame, registries: DataFrame) -> DataFrame:
    """Return the TLDs in `domain` missing from the registry map, flagged `fixable` if they match when lowercased."""
    per_tld = entries.groupBy(tld("domain").alias("tld")).agg(
        count_distinct("domain").alias("domains"), F.min("domain").alias("first_domain")
    )
    known_tlds = registries.select(col("tld").alias("served")).distinct()
    unmatched = per_tld.join(registries, "tld", "left_anti").join(
        known_tlds, lower("tld") == col("served"), "left"
    )
    return unmatched.select(
        *per_tld.columns, col("served").isNotNull().alias("fixable")
    )

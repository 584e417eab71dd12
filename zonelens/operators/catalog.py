"""Filter, compact and update the wide catalog, whose rows are ordered by `row_no`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    left,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from zonelens.functions.text import (
    format_boolean,
    is_filled,
    empty_if_null,
    parse_count,
    trim,
)
from zonelens.lineage import checkpoint, write_with_observation
from zonelens.operators.keyed import (
    broadcast_if_small,
    earliest_per_key,
    join_lookup,
    latest_per_key,
)
from zonelens.operators.ordering import KeyedSequences, add_row_numbers

# Columns that exports can be filtered on.
FILTER_COLUMNS = ("tld", "registrar_name", "registrar_country")
# String columns of a saved catalog.
VALUE_COLUMNS = (
    "domain",
    "tld",
    "status",
    "registration_date",
    "registrar_name",
    "registrar_country",
    "nameservers",
    "delegation_signed",
    "subdomain_count",
    "nslookupa",
    "nslookupmx",
    "nslookuptxt",
    "pages_count",
)


def to_catalog_schema(wide_catalog: DataFrame) -> DataFrame:
    """Select `VALUE_COLUMNS` as strings, dropping the time from the registration date and preserving nulls."""
    string_exprs = {name: col(name).cast("string") for name in VALUE_COLUMNS}
    string_exprs["registration_date"] = left("registration_date", lit(10))
    string_exprs["delegation_signed"] = format_boolean("delegation_signed")
    return wide_catalog.select(
        [expr.alias(name) for name, expr in string_exprs.items()]
    )


def get_changed_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `incoming` rows that are new or differ in `VALUE_COLUMNS` from their domain's latest `existing` row.

    Rows are numbered in domain order, continuing from the highest existing `row_no`.
    """
    latest = latest_per_key(
        existing.select("domain", "row_no", struct(*VALUE_COLUMNS).alias("last")),
        ["domain"],
        ["row_no"],
    )
    # The full outer join keeps every existing domain, so the maximum `row_no` needs no second scan of `existing`.
    joined = incoming.withColumn("is_fresh", lit(True)).join(latest, "domain", "full")

    def checkpoint_changes(df: DataFrame) -> DataFrame:
        # Row numbering samples its input before sorting, so checkpoint to avoid running the join twice.
        return checkpoint(
            df.filter(
                col("is_fresh") & ~struct(*VALUE_COLUMNS).eqNullSafe(col("last"))
            ).select(*VALUE_COLUMNS)
        )

    changed, max_row_no = write_with_observation(
        checkpoint_changes, joined, F.max("row_no")
    )
    return add_row_numbers(changed, ["domain"], "row_no", start=(max_row_no or 0) + 1)


def get_first_rows(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return `row_no` and `columns` from the earliest row for each trimmed, non-blank domain."""
    return earliest_per_key(_key_by_domain(catalog, columns), ["domain"], ["row_no"])


def get_last_rows(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return `row_no` and `columns` from the latest row for each trimmed, non-blank domain."""
    return latest_per_key(_key_by_domain(catalog, columns), ["domain"], ["row_no"])


def _key_by_domain(catalog: DataFrame, columns: Sequence[str]) -> DataFrame:
    return catalog.select(trim("domain").alias("domain"), "row_no", *columns).filter(
        is_filled("domain")
    )


def get_filter_options(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-empty values of each filter column, numbered in code point order."""
    values = (
        catalog.unpivot([], list(FILTER_COLUMNS), "filter_name", "value")
        .filter(is_filled("value"))
        .distinct()
    )
    ranked = (
        KeyedSequences.of(values, ["filter_name"], ["value"])
        .with_count_before("earlier", lit(True))
        .rows()
    )
    return ranked.select("filter_name", "value", (col("earlier") + 1).alias("position"))


def apply_filters(
    catalog: DataFrame, filters: Mapping[str, str | None], ignore_case: bool = False
) -> DataFrame:
    """Apply all equality filters. Null and empty filters are ignored, and null column values never match."""
    for column, value in filters.items():
        if value:
            actual, expected = col(column), lit(value)
            catalog = catalog.filter(
                lower(actual) == lower(expected) if ignore_case else actual == expected
            )
    return catalog


def with_site_counts(df: DataFrame) -> DataFrame:
    """Add `site_count`, the number of distinct domains per `tld`. Null TLDs form one group."""
    site_counts = df.groupBy("tld").agg(count_distinct("domain").alias("site_count"))
    return join_lookup(df, broadcast_if_small(site_counts), ["tld"])


def count_facets(catalog: DataFrame) -> DataFrame:
    """Count rows and distinct domains for each filter combination that has matches; '' denotes an unset filter."""
    combinations = catalog.select("domain", *FILTER_COLUMNS)
    for column in FILTER_COLUMNS:
        facet_values = array_distinct(array(lit(""), empty_if_null(column)))
        combinations = combinations.withColumn(column, explode(facet_values))
    return combinations.groupBy(*FILTER_COLUMNS).agg(
        count("*").alias("row_count"), count_distinct("domain").alias("site_count")
    )


def finished_rows(catalog: DataFrame) -> DataFrame:
    """Return the rows with a domain and a valid `pages_count`, parsed as a number."""
    parsed = catalog.filter(is_filled("domain")).withColumn(
        "pages_count", parse_count("pages_count")
    )
    return parsed.filter(col("pages_count").isNotNull())


def compact_catalog(catalog: DataFrame) -> DataFrame:
    """Deduplicate to the latest finished row per untrimmed domain, with the domain's count of `finished_rows`."""
    value_cols = [
        column for column in catalog.columns if column not in ("domain", "row_no")
    ]
    return (
        finished_rows(catalog)
        .groupBy("domain")
        .agg(
            max_by(struct(*value_cols, "row_no"), "row_no").alias("last"),
            count("*").alias("finished_rows"),
        )
        .select("domain", "last.*", "finished_rows")
    )


def merge(target: DataFrame, source: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Upsert the string `columns` of `source` into `target`, both unique by `domain`, and record each row's `action`.

    Source values take precedence even when they are ''. Change detection treats a null in the target as ''.
    """
    existing = target.select("domain", struct(*columns).alias("old"))
    incoming = source.select("domain", struct(*columns).alias("new"))
    existing_values = struct(
        *(empty_if_null(col("old")[column]).alias(column) for column in columns)
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(existing_values == col("new"), "unchanged")
        .otherwise("updated")
    )
    merged = existing.join(incoming, "domain", "full").withColumn(
        "merged", coalesce("new", "old")
    )
    return merged.select("domain", "merged.*", action.alias("action"))

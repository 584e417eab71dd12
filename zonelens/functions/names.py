"""Domain and hostname parsing, normalization and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    substr,
    substring_index,
    transform,
    when,
)

from zonelens.functions.columns import ColumnOrName, as_column, let
from zonelens.functions.text import trim

PRIORITY_TLD = "nl"

# Length limits from RFC 1035.
MAX_NAME_LENGTH = 253
MAX_LABEL_LENGTH = 63


def tld(name: ColumnOrName) -> Column:
    """Extract the top-level domain (the text after the last dot), or '' if there is no dot."""
    return when(
        as_column(name).contains("."), substring_index(name, ".", -1)
    ).otherwise("")


def has_priority_tld(name: ColumnOrName) -> Column:
    """Check whether a name is under `PRIORITY_TLD`, which is processed first. The match is case-sensitive."""
    return as_column(name).endswith(f".{PRIORITY_TLD}")


def priority_tier(name: ColumnOrName) -> Column:
    """Return 0 for second-level domains under the priority TLD, 1 for their subdomains and 2 otherwise."""
    in_priority_tld = has_priority_tld(name) & (as_column(name) != f".{PRIORITY_TLD}")
    return when(~in_priority_tld, 2).when(dot_count(name) == 1, 0).otherwise(1)


def dot_count(name: ColumnOrName) -> Column:
    """Count the dots in a name."""
    return length(name) - length(replace(name, lit(".")))


def strip_root_dot(name: ColumnOrName) -> Column:
    """Remove a single trailing dot from a name."""
    return regexp_replace(name, r"\.\z", "")


def canonical_host(name: ColumnOrName) -> Column:
    """Normalize a hostname for comparison: trim, lowercase and remove a single trailing dot."""
    return strip_root_dot(lower(trim(name)))


def is_subdomain(host: ColumnOrName, domain: ColumnOrName) -> Column:
    """Check whether `host` is a non-empty prefix followed by a dot and `domain`."""
    return substr(host, lit(2)).endswith(concat(lit("."), domain))


def parent_domains(name: ColumnOrName) -> Column:
    """Return the parent domains of a name, shortest first, excluding the TLD."""

    def build_suffixes(num_dots: Column) -> Column:
        label_counts = when(num_dots >= 2, sequence(lit(2), num_dots)).otherwise(
            array()
        )
        return transform(
            label_counts, lambda n: call_function("substring_index", name, lit("."), -n)
        )

    return let(dot_count(name), build_suffixes)


def domain_validation_error(name: ColumnOrName) -> Column:
    """Return the first validation error for an already trimmed domain name, or null if it is valid."""
    name = as_column(name)
    has_long_label = (length(name) > MAX_LABEL_LENGTH) & name.rlike(
        f"[^.]{{{MAX_LABEL_LENGTH + 1}}}"
    )
    return (
        when(name == "", "blank")
        .when(~name.contains("."), "no_dot")
        .when((length(name) > MAX_NAME_LENGTH) | has_long_label, "too_long")
        .when(
            name.startswith(".") | name.endswith(".") | name.contains(".."),
            "empty_label",
        )
        .when(octet_length(name) > length(name), "non_ascii")
        .when(name.rlike("[^A-Za-z0-9.-]"), "bad_character")
        .when(
            name.startswith("-")
            | name.endswith("-")
            | name.contains(".-")
            | name.contains("-."),
            "hyphen_edge",
        )
    )

"""Parsing of DNS record values from resolver stdout."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    when,
)

from zonelens.functions.columns import ColumnOrName, as_column
from zonelens.functions.text import trim, strip_trailing

# Record types queried for every domain.
RECORD_TYPES = ("A", "AAAA", "CNAME", "MX", "NS", "TXT", "SRV", "SOA")

DMARC_PREFIX = "_dmarc."
VALUE_SEPARATOR = " | "

# The text that precedes a value in the resolver's output, per query type.
MARKERS = {
    "A": "Address:",
    "AAAA": "Address:",
    "CNAME": "canonical name = ",
    "MX": "mail exchanger = ",
    "NS": "nameserver = ",
    "TXT": 'text = "',
    "SRV": "mail addr = ",
    "SOA": "serial = ",
    "PTR": "Name:",
}

# The local resolver prints its own address before every answer, so drop A, AAAA and PTR values with these prefixes.
RESOLVER_PREFIXES = ("127.0.0.1", "127.0.0.53")
_ADDRESS_TYPES = ("A", "AAAA", "PTR")
_RESOLVER_HEADER = r"Server:[^\r\n]*+\s++Address:[^\r\n]*+|Address:[^\r\n#]*+#"


def extract_marker_values(stdout: ColumnOrName, record_type: str) -> Column:
    """Extract the untrimmed text after the record type's marker on each line. TXT values end before the last quote."""
    closing_quote = '"' if record_type == "TXT" else ""
    return regexp_extract_all(
        stdout, lit(rf"{MARKERS[record_type]}([^\r\n]*){closing_quote}"), 1
    )


def parse_record_values(stdout: ColumnOrName, record_type: str) -> Column:
    """Parse the values for a fixed record type, preserving order and duplicates. Return null for a failed lookup."""

    def is_record_value(text: Column) -> Column:
        is_valid = text != ""
        if record_type in _ADDRESS_TYPES:
            for prefix in RESOLVER_PREFIXES:
                is_valid &= ~text.startswith(prefix)
        return is_valid

    return F.filter(
        transform(extract_marker_values(stdout, record_type), trim), is_record_value
    )


def parse_answer_values(
    stdout: ColumnOrName,
    query_type: ColumnOrName,
    record_types: Iterable[str] = MARKERS,
) -> Column:
    """Apply `parse_record_values` using each row's query type. Return null for types not in `record_types`."""
    return coalesce(
        *(
            when(as_column(query_type) == rtype, parse_record_values(stdout, rtype))
            for rtype in record_types
        )
    )


def classify_address_response(stdout: ColumnOrName) -> Column:
    """Classify an A or AAAA response as 'address', 'no_such_name', 'server_failure' or 'empty'."""
    answer = regexp_replace(stdout, _RESOLVER_HEADER, "")
    return (
        when(answer.rlike(r": (?:NXDOMAIN|Non-existent domain)\b"), "no_such_name")
        .when(
            answer.rlike(r"(?:Address:|has AAAA address)[ \t]*+[0-9A-Fa-f:]"), "address"
        )
        .when(
            answer.rlike(
                r": (?:SERVFAIL|REFUSED|FORMERR|NOTIMP|Server failed)\b|timed out"
            ),
            "server_failure",
        )
        .otherwise("empty")
    )


def join_record_values(values: ColumnOrName) -> Column:
    """Join record values into a single string delimited by `VALUE_SEPARATOR`."""
    return array_join(values, VALUE_SEPARATOR)


def is_dmarc_lookup() -> Column:
    """Check whether a lookup queries a domain's DMARC record."""
    return (col("query_type") == "TXT") & col("query_name").startswith(DMARC_PREFIX)


def extract_dmarc_domain(query_name: ColumnOrName) -> Column:
    """Extract the domain from a DMARC query name."""
    return substr(query_name, lit(len(DMARC_PREFIX) + 1))


def extract_dmarc_texts(stdout: ColumnOrName) -> Column:
    """Extract the TXT values from a DMARC response. Lines without a tab are informational and are skipped."""
    marker = MARKERS["TXT"]
    records = F.filter(
        split(stdout, r"[\r\n]"),
        lambda line: line.contains("\t") & line.contains(marker),
    )
    return transform(
        records, lambda line: trim(strip_trailing(split(line, marker)[1], '"'))
    )

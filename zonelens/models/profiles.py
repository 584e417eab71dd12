"""Cleaned per-domain features derived from the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, substring_index, when, year

from zonelens.functions.columns import null_as_false
from zonelens.functions.dates import leading_date
from zonelens.functions.text import is_filled, parse_count
from zonelens.operators.keyed import latest_per_key

# Older catalogs store a failed lookup's error message as the column value, starting with this prefix.
ERROR_PREFIX = "Error:"


def build_domain_profiles(catalog: DataFrame) -> DataFrame:
    """Build features from the last catalog row for each non-empty domain. Invalid and negative counts become null."""

    def parse_non_negative_count(column: str) -> Column:
        return when(parse_count(column) >= 0, parse_count(column))

    def classify_dns_lookup(column: str) -> Column:
        return (
            when(col(column).startswith(ERROR_PREFIX), "unknown")
            .when(is_filled(column), "yes")
            .otherwise("no")
        )

    profiles = catalog.filter(is_filled("domain")).select(
        "domain",
        "row_no",
        parse_non_negative_count("pages_count").alias("pages_count"),
        parse_non_negative_count("subdomain_count").alias("subdomain_count"),
        year(leading_date("registration_date")).alias("registration_year"),
        classify_dns_lookup("nslookupa").alias("has_address"),
        classify_dns_lookup("nslookupmx").alias("has_mail"),
        classify_dns_lookup("nslookuptxt").alias("has_text"),
        null_as_false(col("delegation_signed") == "True").alias("signed"),
        substring_index(substring_index(lower("nameservers"), ",", 1), ".", -2).alias(
            "dns_provider"
        ),
    )
    return latest_per_key(profiles, ["domain"], ["row_no"]).drop("row_no")

"""Registrar and registrant reports, based on each domain's latest valid registry response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lower,
    year,
)

from zonelens.functions import rdap
from zonelens.functions.dates import leading_date
from zonelens.functions.names import tld
from zonelens.functions.text import is_filled, trim
from zonelens.operators.catalog import get_last_rows
from zonelens.operators.ordering import rank_by_count
from zonelens.operators.registrations import get_latest_fields


def compute_market_share(responses: DataFrame) -> DataFrame:
    """Compute each registrar's domain count, signed domain count, share and rank per TLD. Ties share a rank."""
    counts = (
        get_latest_fields(
            responses, registrar_name=rdap.registrar_name, signed=rdap.is_signed
        )
        .filter(is_filled("registrar_name"))
        .groupBy(tld("domain").alias("tld"), "registrar_name")
        .agg(count("*").alias("domains"), count_if("signed").alias("signed_domains"))
    )
    share = col("domains") / col("total")
    return rank_by_count(counts, ["tld"], "domains").select(
        *counts.columns, share.alias("share"), "rank"
    )


def count_transfers(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Count domain transfers per registrar pair since the catalog snapshot, gross and net of reverse transfers."""
    previous = get_last_rows(catalog, "registrar_name").select(
        "domain", col("registrar_name").alias("from_registrar")
    )
    current = get_latest_fields(responses, to_registrar=rdap.registrar_name)
    pair_cols = ("from_registrar", "to_registrar")
    transfers = (
        previous.join(current, "domain")
        .filter(is_filled("from_registrar") & is_filled("to_registrar"))
        .filter(col("from_registrar") != col("to_registrar"))
        .groupBy(*pair_cols)
        .agg(count("*").alias("domains"))
    )
    bidirectional_total = F.sum("domains").over(
        Window.partitionBy(least(*pair_cols), greatest(*pair_cols))
    )
    return transfers.withColumn("net_domains", 2 * col("domains") - bidirectional_total)


def summarize_cohorts(responses: DataFrame) -> DataFrame:
    """Compute the domain count, signed share and running total per TLD and registration year.

    The year is read from the raw date, without time zone conversion.
    """

    def extract_year(document: Column) -> Column:
        return year(leading_date(rdap.event_date(document, "registration")))

    cohorts = (
        get_latest_fields(responses, year=extract_year, signed=rdap.is_signed)
        .filter(col("year").isNotNull())
        .groupBy(tld("domain").alias("tld"), "year")
        .agg(
            count("*").alias("domains"),
            avg(col("signed").cast("int")).alias("signed_share"),
        )
    )
    return cohorts.withColumn(
        "running_domains",
        F.sum("domains").over(Window.partitionBy("tld").orderBy("year")),
    )


def find_registrant_portfolios(responses: DataFrame) -> DataFrame:
    """Find registrant email addresses with at least two domains, ignoring case and surrounding whitespace."""

    def extract_email(document: Column) -> Column:
        return lower(
            trim(
                rdap.extract_vcard_text(
                    rdap.extract_vcard(document, "registrant"), "email"
                )
            )
        )

    return (
        get_latest_fields(responses, email=extract_email)
        .filter(is_filled("email"))
        .groupBy("email")
        .agg(
            count("*").alias("domains"),
            count_distinct(tld("domain")).alias("tlds"),
            F.min("domain").alias("first_domain"),
        )
        .filter(col("domains") >= 2)
    )

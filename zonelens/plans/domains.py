"""Views and data quality checks for the domain list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonelens.lineage import checkpoint
from zonelens.operators import domain_list
from zonelens.sources.stored import OutputStore
from zonelens.sources.tables import read_table


def sorted_domain_view(
    spark: SparkSession, data_dir: str, view: str = "sorted_domains"
) -> DataFrame:
    """Number the listed domains with .nl names first, and register the sorted result as the temp view `view`."""
    numbered_domains = domain_list.number_by_priority(
        read_table(spark, data_dir, "domain_lines")
    )
    numbered_domains.orderBy("position").createOrReplaceTempView(view)
    return numbered_domains


def top_ten_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten listed domains with .nl names first."""
    return domain_list.top_n_by_priority(
        read_table(spark, data_dir, "domain_lines"), 10
    )


def domain_name_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the domain list, split it into `sound_lines` and `problem_lines`, and return the latter."""
    outputs = OutputStore(spark, out_dir)
    audited_lines = checkpoint(
        domain_list.audit_names(read_table(spark, data_dir, "domain_lines"))
    )
    outputs.store(
        "sound_lines", audited_lines.filter(col("problem").isNull()).drop("problem")
    )
    return outputs.store(
        "problem_lines", audited_lines.filter(col("problem").isNotNull())
    )


def listed_parent_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed domains that are subdomains of other listed domains."""
    return domain_list.match_parents(read_table(spark, data_dir, "domain_lines"))

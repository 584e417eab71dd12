"""Enrich a user-provided table with per-domain results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import BooleanType, DataType, StringType

from zonelens.functions.text import format_boolean, trim
from zonelens.operators.keyed import join_lookup


def domain_join_key() -> Column:
    """Return the join key for a user-provided table: `domain`, cast to string and trimmed."""
    return trim(col("domain").cast("string")).alias("domain")


def widen(df: DataFrame, results: Sequence[DataFrame]) -> DataFrame:
    """Left join `results`, each unique by `domain`, onto `df` by trimmed domain. All input rows are preserved.

    In matched rows, result values (including nulls) overwrite input columns of the same name, in any letter case,
    and are cast to their type. Other result columns are appended. The results are joined to each other first, so
    the wide table is shuffled only once.
    """
    # The output of each full join is reshuffled for the next, so join the widest results last.
    packed_results = [
        result.select(
            "domain", struct(*result.drop("domain").columns).alias(f"result_{index}")
        )
        for index, result in sorted(
            enumerate(results), key=lambda item: len(item[1].columns)
        )
    ]
    lookup = reduce(
        lambda left, right: left.join(right, "domain", "full"), packed_results
    )
    keyed = df.select(domain_join_key(), struct("*").alias("own"))

    input_fields = {field.name.lower(): field for field in df.schema}
    columns = {field.name: col("own")[field.name] for field in df.schema}
    for index, result in enumerate(results):
        result_struct = col(f"result_{index}")
        for field in result.drop("domain").schema:
            if input_field := input_fields.get(field.name):
                value = _cast_value(
                    result_struct[field.name], field.dataType, input_field.dataType
                )
                columns[input_field.name] = when(
                    result_struct.isNotNull(), value
                ).otherwise(columns[input_field.name])
            else:
                columns[field.name] = result_struct[field.name]
    return join_lookup(keyed, lookup, ["domain"], "left").select(
        [expr.alias(name) for name, expr in columns.items()]
    )


def _cast_value(value: Column, from_type: DataType, to_type: DataType) -> Column:
    return (
        format_boolean(value)
        if (from_type, to_type) == (BooleanType(), StringType())
        else value.try_cast(to_type)
    )

"""File formats for stored results. Each round-trips data losslessly unless noted otherwise."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, when
from pyspark.sql.types import StringType, StructField, StructType

from zonelens import files


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its options."""

    source: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, folder: str) -> None:
        """Write `df` to a new folder, adding a `_SUCCESS` marker on completion."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(folder, format=self.source, **self.write_options)

    def read(
        self, spark: SparkSession, folders: list[str], schema: StructType
    ) -> DataFrame:
        """Read folders with an explicit schema."""
        return spark.read.load(
            folders, format=self.source, schema=schema, **self.read_options
        )


class MarkedNullFormat(FileFormat):
    r"""A format that can't natively distinguish null from ''. Null is written as \N, as database loaders expect.

    Strings that look like the null marker are escaped with an extra backslash on write and unescaped on read.
    """

    def write(self, df: DataFrame, folder: str) -> None:
        escaped_columns = {
            name: regexp_replace(df[name].cast("string"), r"\A\\++N\z", r"\\$0")
            for name in df.columns
        }
        super().write(df.withColumns(escaped_columns).fillna(r"\N"), folder)

    def read(
        self, spark: SparkSession, folders: list[str], schema: StructType
    ) -> DataFrame:
        raw_df = super().read(
            spark,
            folders,
            StructType([StructField(name, StringType()) for name in schema.names]),
        )
        return raw_df.select(
            [
                _decode_null_marker(raw_df[column.name])
                .cast(column.dataType)
                .alias(column.name)
                for column in schema
            ]
        )


class BucketedParquet(FileFormat):
    """Parquet bucketed by `domain`, so a join on that key shuffles only the other side.

    Spark stores bucketing metadata in its catalog, so the files are briefly registered as a table. The table is
    external, so dropping it deletes no files. The bucket count is stored in the name of a marker file; without the
    marker, the files are read as unbucketed Parquet.
    """

    def write(self, df: DataFrame, folder: str) -> None:
        spark = df.sparkSession
        table_name = f"zonelens_{uuid.uuid4().hex}"
        num_buckets = bucket_count(spark)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.bucketBy(num_buckets, "domain").saveAsTable(
            table_name, self.source, path=files.qualify_path(spark, folder)
        )
        spark.sql(f"DROP TABLE {table_name}")
        files.create_empty_file(spark, f"{folder}/_buckets-{num_buckets}")

    def read(
        self, spark: SparkSession, folders: list[str], schema: StructType
    ) -> DataFrame:
        markers = files.list_child_names(spark, folders[0], "_buckets-*")
        if len(folders) > 1 or not markers:
            return super().read(spark, folders, schema)
        table_name = f"zonelens_{uuid.uuid4().hex}"
        num_buckets = int(markers[0].partition("-")[2])
        storage_clause = (
            f"USING {self.source} CLUSTERED BY (domain) INTO {num_buckets} BUCKETS"
        )
        sql_args = {"folder": files.qualify_path(spark, folders[0])}
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) {storage_clause} LOCATION :folder",
            sql_args,
        )
        df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        return df


def bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, so a join input already grouped by `domain` also avoids a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _decode_null_marker(column: Column) -> Column:
    return when(column != r"\N", regexp_replace(column, r"\A\\(?=\\++N\z)", ""))


# RFC 4180 with a header. Spark's defaults would trim fields, escape with backslashes and rewrite line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files can't be split across tasks, so limit the records per file.
_CSV_WRITE_OPTIONS = {**_CSV_OPTIONS, "maxRecordsPerFile": "1000000"}
# Use a `nullValue` that never occurs in the data, so only unquoted empty fields are null and "" reads as ''.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "nullValue": uuid.uuid4().hex,
}
_QUOTED_CSV_WRITE_OPTIONS = {**_CSV_WRITE_OPTIONS, "quoteAll": "true"}

PARQUET = FileFormat("parquet")
BUCKETED = BucketedParquet("parquet")
TEXT = FileFormat("text")
# For optional job metadata: a corrupt file reads as empty.
LENIENT_TEXT = FileFormat("text", read_options={"ignoreCorruptFiles": "true"})
CSV = FileFormat("csv", _CSV_WRITE_OPTIONS, _CSV_READ_OPTIONS)
QUOTED_CSV = MarkedNullFormat("csv", _QUOTED_CSV_WRITE_OPTIONS, _CSV_READ_OPTIONS)
# For readers that don't support a null marker: null and '' are both written as "" and both read as null.
PLAIN_QUOTED_CSV = FileFormat(
    "csv", _QUOTED_CSV_WRITE_OPTIONS, {**_CSV_READ_OPTIONS, "nullValue": ""}
)

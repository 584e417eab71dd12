"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import threading
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonelens.plain_sql import load_statement
from zonelens.sources.stored import require_parts
from zonelens.sources.tables import SCHEMAS

# AQE would otherwise coalesce small datasets into one partition, hiding bugs at partition boundaries.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def append_input_file(data_dir: Path, table: str, rows: Iterable[tuple]) -> str:
    """Append a Parquet file to an input table and return the data directory. Omitted trailing columns are null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        create_arrow_table(rows, SCHEMAS[table]),
        table_dir / f"part-{part_number}.parquet",
    )
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, with floats rounded to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in a data directory and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, job: str, data_dir: str) -> None:
    columns, rows = run_sql(data_dir, load_statement(job))
    assert result_df.columns == columns
    assert to_multiset(result_df) == to_multiset(rows)


def get_final_plan(df: DataFrame) -> str:
    """Return the final physical plan after adaptive execution. The DataFrame must already have been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().rpartition("== Initial Plan ==")[0] or output.getvalue()


def evaluate(spark: SparkSession, column_fn, values: Iterable) -> list:
    """Apply a column function to each string or tuple of strings and return the results in input order."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    input_df = create_df(
        spark, rows, ", ".join(f"text_{index} string" for index in range(len(rows[0])))
    )
    return [
        row[0]
        for row in input_df.select(
            column_fn(*(input_df[name] for name in input_df.columns))
        ).collect()
    ]


def read_data_files(spark: SparkSession, path: Path) -> list[str]:
    """Return the text content of each data file in a stored table."""
    files = [
        file
        for part in require_parts(spark, str(path))
        for file in sorted(Path(part).glob("part-*"))
    ]
    return [file.read_bytes().decode() for file in files]


def build_zip(
    *members: tuple[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def losing_executor_data(spark, times=15, every_seconds=0.2):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()

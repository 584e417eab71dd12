import csv
import io
import random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.support import to_multiset, create_df, settings, read_data_files
from zonelens.errors import InputError
from zonelens.lineage import materialize, get_checkpoint_dir
from zonelens.sources import formats
from zonelens.sources.stored import OutputStore, StoredTable, read_stored

SCHEMA = "key string, number bigint, note string"


@pytest.fixture(scope="module")
def awkward_rows():
    """Generate rows with edge-case values that are often lost in a CSV round trip."""
    rng = random.Random(1)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "a",
        "null",
        "\\N",
        "#",
        "\ufeff",
        "😀",
        "\x85",
        "\0",
    ]

    def generate_value():
        return (
            None
            if rng.random() < 0.05
            else "".join(rng.choices(tokens, k=rng.randint(0, 4)))
        )

    return [
        (generate_value(), number or None, generate_value()) for number in range(3000)
    ]


@pytest.mark.parametrize(
    "file_format", [formats.CSV, formats.QUOTED_CSV], ids=["csv", "quoted"]
)
def test_csv_round_trip_is_lossless(spark, tmp_path, awkward_rows, file_format):
    stored_df = OutputStore(spark, tmp_path).store(
        "rows", create_df(spark, awkward_rows, SCHEMA), file_format
    )
    assert to_multiset(stored_df) == to_multiset(awkward_rows)


def test_plain_quoted_csv_is_standard_csv_with_empty_fields_for_nulls(
    spark, tmp_path, awkward_rows
):
    stored_df = OutputStore(spark, tmp_path).store(
        "rows", create_df(spark, awkward_rows, SCHEMA), formats.PLAIN_QUOTED_CSV
    )

    assert to_multiset(stored_df) == to_multiset(
        [value or None for value in row] for row in awkward_rows
    )
    for text in read_data_files(spark, tmp_path / "rows"):
        rewritten = io.StringIO()
        records = csv.reader(io.StringIO(text, newline=""))
        csv.writer(rewritten, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(
            records
        )
        assert text.startswith('"key","number","note"\n')
        assert text == rewritten.getvalue()


def test_failed_replace_preserves_existing_data(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert to_multiset(table.read()) == to_multiset(spark.range(3))

    table.replace(table.read().withColumn("id", col("id") + 10))
    assert to_multiset(read_stored(spark, str(tmp_path))) == to_multiset(
        spark.range(10, 13)
    )


def test_read_ignores_uncommitted_append(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2))
    table.append(spark.range(2, 4))
    (tmp_path / "000002-added" / "_SUCCESS").unlink()
    assert to_multiset(table.read()) == to_multiset(spark.range(2))

    table.append_new(spark.range(5), "id")
    assert to_multiset(table.read()) == to_multiset(spark.range(5))


def test_replace_and_clear_do_not_delete_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not the library's")
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(3))
    paths_before = set(tmp_path.rglob("*"))
    table.clear()
    assert table.read().isEmpty()
    assert paths_before < set(tmp_path.rglob("*"))


def test_append_matches_columns_by_name_and_skips_existing_keys(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, formats.CSV)
    assert table.read().isEmpty()
    table.append_new(create_df(spark, [("a", 1, "first")], SCHEMA), "key")
    table.append_new(
        create_df(spark, [("again", "a"), ("second", "b")], "note string, key string"),
        "key",
    )

    assert to_multiset(table.read()) == to_multiset(
        [("a", 1, "first"), ("b", None, "second")]
    )
    with pytest.raises(InputError, match="extra"):
        table.append(create_df(spark, [("c", "lost")], "key string, extra string"))


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
